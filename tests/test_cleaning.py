"""Tests for spec-driven cleaning: step order, error handling and custom specs."""

import logging
from dataclasses import replace
from decimal import Decimal

import pytest

from tallyloom.errors import (
    MissingColumnsError,
    DuplicateKeyError,
    UnreadableSourceError,
)
from tallyloom.operators.cleaning import clean, clean_clustered
from tallyloom.plans.loading.loads import clean_orders, load
from tallyloom.plans.profiling.keys import duplicate_keys
from tallyloom.sources.catalog import CUSTOMERS, ORDER_ITEMS, PAYMENTS
from tallyloom.sources.spec import MoneyRule, TextRule
from tests.support import make_df, collect_sorted, write_tables

PAYMENT_COLUMNS = "order_id string, payment_type string, payment_value string"


@pytest.mark.parametrize("cleaner", [clean, clean_clustered])
def test_deduplicates_after_casting_and_before_repairs(spark, cleaner):
    raw_rows = [
        ("o1", "card", "10.0"),
        ("o1", "card", "10.00"),
        ("o1 ", "card", "10"),
        ("o2", "NA", "-3"),
        ("o2", "", "-3"),
        ("o2", None, "junk"),
    ]
    cleaned_df = cleaner(make_df(spark, PAYMENT_COLUMNS, raw_rows), PAYMENTS)
    assert (
        collect_sorted(cleaned_df) == [("o1", "card", 10)] * 2 + [("o2", None, 0)] * 2
    )


def test_fills_missing_markers_but_not_whitespace_only_text(spark):
    schema = "customer_id string, customer_city string, customer_state string"
    raw_rows = [("c1", "\t", "NA"), ("c2", None, " NA"), ("c3", " São  Vau", "na")]
    assert collect_sorted(clean(make_df(spark, schema, raw_rows), CUSTOMERS)) == [
        ("c1", "", "UNKNOWN"),
        ("c2", "unknown", "NA"),
        ("c3", "são  vau", "NA"),
    ]


@pytest.mark.parametrize("cleaner", [clean, clean_clustered])
def test_accepts_typed_input_and_special_characters_in_extra_column_names(
    spark, cleaner
):
    schema = "order_id long, product_id long, price double, freight_value double, `a.b c` double"
    raw_rows = [(1, 2, float("nan"), -5.0, float("nan")), (1, 2, None, -5.0, None)]
    cleaned_df = cleaner(make_df(spark, schema, raw_rows), ORDER_ITEMS)
    assert cleaned_df.columns[-1] == "a.b c"
    assert collect_sorted(cleaned_df) == [(1, 2, 0, -5, None)]


def test_error_reports_source_and_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="'payments'.*: order_id, payment_value"
    ):
        clean(make_df(spark, "ORDER_ID string, payment_type string", []), PAYMENTS)


def test_error_reports_missing_table_name(spark, tmp_path):
    with pytest.raises(UnreadableSourceError, match="raw_orders"):
        clean_orders(spark, str(tmp_path))


def test_applies_custom_rules_and_steps(spark):
    spec = replace(
        PAYMENTS.with_rules(
            payment_value=MoneyRule(), payment_type=TextRule(fill="other")
        ),
        extra_steps=(lambda df: df.where("payment_value < 0"),),
    )
    raw_df = make_df(
        spark, PAYMENT_COLUMNS, [("o1", None, "-1.005"), ("o2", "card", "3")]
    )
    assert collect_sorted(clean(raw_df, spec)) == [("o1", "other", Decimal("-1.01"))]


def test_load_logs_duplicate_count_and_overwrites_output(spark, tmp_path, caplog):
    load(
        make_df(spark, PAYMENT_COLUMNS, [("old", "card", "1")]), PAYMENTS, str(tmp_path)
    )
    with caplog.at_level(logging.INFO, "tallyloom"):
        raw_df = make_df(spark, PAYMENT_COLUMNS, [("o1", "card", "1")] * 3)
        loaded_df = load(raw_df, PAYMENTS, str(tmp_path))
    assert collect_sorted(loaded_df) == [("o1", "card", 1)]
    assert "payments: dropped 2 repeated rows" in caplog.text


def test_strict_key_check_reports_duplicate_key_count(spark, tmp_path):
    customers = [
        ("c1", "a"),
        ("c1", "b"),
        (" c2", "a"),
        ("c2", "a"),
        (None, "a"),
        (None, "b"),
    ]
    folder = write_tables(tmp_path, raw_customers=customers)
    with pytest.raises(DuplicateKeyError, match="'customers' has 2 .* customer_id"):
        duplicate_keys(spark, folder, strict=True)
