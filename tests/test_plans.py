"""Physical plan checks for the queries that matter most to cluster performance."""

import re
from datetime import date
from functools import partial
from unittest.mock import Mock, patch

import pytest

from tallyloom.plans.deliveries.reading import csv_scan
from tallyloom.plans.reconciliation.orders import reconciled_orders
from tallyloom.plans.reconciliation.outcome import (
    monthly_quality_trend,
    unreconciled_orders,
)
from tallyloom.plans.reconciliation.rollups import item_totals, payment_summary
from tallyloom.plans.repairs.orders import resolve_key_conflicts
from tallyloom.plans.repairs.products import interpolate_values
from tallyloom.plans.reporting.report import figures_of_exports
from tallyloom.plans.reporting.sales import read_sales
from tallyloom.plans.reporting.series import state_daily_volume
from tallyloom.session import session_settings
from tallyloom.storage.scratch import store_in
from tests.support import (
    get_physical_plan,
    collect_sorted,
    count_rows_read,
    task_metrics,
    write_tables,
)


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize("query", [item_totals, payment_summary, resolve_key_conflicts])
def test_deduplication_and_aggregation_share_one_shuffle(spark, small_tables, query):
    assert count_shuffles(query(spark, small_tables)) == 1


def test_each_export_is_shuffled_once_per_join_key(
    spark, small_tables, without_broadcasts
):
    reconciled = reconciled_orders(spark, small_tables)
    assert count_shuffles(reconciled) == 7
    assert "Python" not in get_physical_plan(reconciled)


def test_report_scans_items_and_payments_once(
    spark, small_tables, tmp_path, without_broadcasts
):
    mock_store = Mock(side_effect=partial(store_in, str(tmp_path)))
    with patch("tallyloom.plans.reporting.report.report_figures") as mock_figures:
        figures_of_exports(spark, small_tables, mock_store)
    facts, counters, sales = dfs = (
        *mock_store.call_args.args,
        *mock_figures.call_args.args,
    )
    operator_counts = [
        (get_physical_plan(df).count("FileScan"), count_shuffles(df)) for df in dfs
    ]
    assert operator_counts == [(3, 4), (3, 4), (3, 4)]
    assert set(facts.inputFiles()).isdisjoint(
        [*counters.inputFiles(), *sales.inputFiles()]
    )


@pytest.mark.parametrize(
    "query",
    [
        partial(read_sales, with_category=False),
        unreconciled_orders,
        monthly_quality_trend,
    ],
)
def test_item_existence_checks_prune_unused_columns(spark, small_tables, query):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, small_tables))
    )
    assert scans and not any("price" in columns for columns in scans)


def test_source_name_filter_is_pushed_down_to_the_scan(spark, small_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(source_name,order_items)" in get_physical_plan(
            csv_scan(spark, small_tables)
        )


def test_reports_avoid_join_fanout_on_conflicting_customer_rows(spark, tmp_path):
    ids = [f"o{n}" for n in range(300)]
    folder = write_tables(
        tmp_path,
        raw_orders=[(order_id, "guest", "shipped") for order_id in ids],
        raw_order_items=zip(ids),
        raw_payments=[(order_id, 1, "card", 1, "2") for order_id in ids],
        raw_customers=[("guest", f"person {n}") for n in range(500)],
    )
    sales = read_sales(spark, folder, with_category=True)
    assert collect_sorted(sales, "order_count", "revenue") == [(500, 1000)] * 300


def test_only_the_hot_product_is_sorted_across_tasks(spark, tmp_path, as_if_huge):
    items = [
        (f"o{n % 50}", n, "hot" if n < 1000 else f"p{n}", "1") for n in range(4000)
    ]
    orders = [(f"o{n}", "c", "shipped", "2024-01-01") for n in range(50)]
    folder = write_tables(tmp_path / "in", raw_order_items=items, raw_orders=orders)
    result = interpolate_values(spark, folder)
    assert (
        count_shuffles(result) == 4 and get_physical_plan(result).count("FileScan") == 2
    )
    with task_metrics(spark, tmp_path / "log") as tasks:
        assert len(result.collect()) == 4000
    # Allow one read of each export and of the hot product's rows, plus a row per segment per scan.
    assert count_rows_read(tasks) < 4000 + 50 + 1000 + 100


def test_outlier_date_generates_complete_series_across_tasks(
    spark, tmp_path, as_if_huge
):
    folder = write_tables(
        tmp_path / "in",
        raw_orders=[
            ("a", "c", "shipped", "2024-01-01"),
            ("b", "c", "shipped", "2224-01-01"),
        ],
        raw_order_items=["a", "b"],
        raw_payments=[(order_id, 1, "card", 1, "2") for order_id in "ab"],
        raw_customers=["c"],
    )
    days = (date(2224, 1, 1) - date(2024, 1, 1)).days + 1
    agg_exprs = (
        "count(DISTINCT purchase_date)",
        "count(*)",
        "sum(revenue)",
        "sum(revenue_7d)",
    )
    with task_metrics(spark, tmp_path / "log") as tasks:
        series = state_daily_volume(spark, folder)
        assert collect_sorted(series.selectExpr(*agg_exprs)) == [
            (days, days, 4, 7 * 2 + 2)
        ]
    assert "Window" not in get_physical_plan(series)
    assert (
        max(t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in tasks)
        < 0.4 * days
    )
