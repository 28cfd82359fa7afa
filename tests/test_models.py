"""Evaluate the models on held-out rows and injected anomalies."""

import hashlib
import itertools
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, mode

from tallyloom.functions.text import MISSING_MARKERS
from tallyloom.plans.models.anomalies import score_order_anomalies
from tallyloom.plans.models.category import predict_missing_category
from tallyloom.plans.models.freight import (
    fit_freight_models,
    predict_missing_freight,
    with_predicted_freight,
)
from tallyloom.sources.catalog import SOURCES
from tallyloom.statements import build_statement
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted,
    run_sql,
    write_tables,
)


def is_held_out(key):
    is_present = key not in (None, "", *MISSING_MARKERS)
    return is_present and hashlib.md5(key.strip().encode()).hexdigest() < "3"


def read_export_rows(folder):
    names = (f"raw_{spec.name}" for spec in SOURCES)
    return {name: run_sql(folder, f"FROM {name}")[1] for name in names}


def test_category_model_beats_majority_class_baseline_on_held_out_products(
    spark, medium_tables
):
    products = predict_missing_category(spark, medium_tables)
    majority_class = (
        products.where("NOT held_out").select(mode("known_category")).first()[0]
    )
    held_out = products.where("held_out").collect()
    model_correct = sum(
        row.predicted_category == row.known_category for row in held_out
    )
    baseline_correct = sum(row.known_category == majority_class for row in held_out)
    assert len(held_out) >= 100
    assert (model_correct - baseline_correct) / len(held_out) >= 0.2


def test_freight_model_beats_median_baseline_on_held_out_items(spark, medium_tables):
    items = predict_missing_freight(spark, medium_tables)
    median = items.where("NOT held_out").select(F.median("known_freight")).first()[0]
    errors = (
        avg(F.abs(col("known_freight") - x)) for x in (items.predicted_freight, median)
    )
    row_count, mae, baseline_mae = (
        items.where("held_out").select(count("*"), *errors).first()
    )
    assert row_count >= 1000
    assert mae <= 0.6 * baseline_mae


def test_held_out_categories_do_not_leak_into_training(spark, small_tables, tmp_path):
    tables = read_export_rows(small_tables)
    tables["raw_products"] = [
        (key, "changed" if is_held_out(key) else label, *sizes)
        for key, label, *sizes in tables["raw_products"]
    ]
    before, after = (
        collect_sorted(
            predict_missing_category(spark, folder).drop("known_category", "held_out")
        )
        for folder in (small_tables, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after, before)


def test_held_out_freight_values_do_not_leak_into_training(
    spark, small_tables, tmp_path
):
    tables = read_export_rows(small_tables)
    tables["raw_order_items"] = [
        (*row[:4], "999" if is_held_out(row[0]) else row[4])
        for row in tables["raw_order_items"]
    ]
    before, after = (
        collect_sorted(
            predict_missing_freight(spark, folder)
            .drop("known_freight", "held_out")
            .distinct()
        )
        for folder in (small_tables, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after, before)


def test_every_messy_product_gets_a_label_seen_in_training(
    spark, messy_tables, as_if_huge
):
    products = predict_missing_category(spark, messy_tables).collect()
    _, cleaned = run_sql(messy_tables, build_statement("clean_products"))
    train_labels = {row.known_category for row in products if not row.held_out} - {None}
    assert sorted(row.product_id for row in products) == sorted(
        {r[0] for r in cleaned} - {None}
    )
    assert all(
        row.predicted_category in train_labels and 0 < row.confidence <= 1
        for row in products
    )


def test_category_model_supports_high_cardinality_labels(spark, tmp_path):
    sizes = [(2 ** (n % 11), 2 ** (n // 11 % 11), 2 ** (n // 121)) for n in range(1200)]
    keys = (key for key in map(str, itertools.count()) if not is_held_out(key))
    products = [
        (next(keys), f"label {n}", *size)
        for n, size in enumerate(sizes)
        for _ in range(2)
    ]
    folder = write_tables(tmp_path, raw_products=products)
    predictions = collect_sorted(
        predict_missing_category(spark, folder), "product_id", "predicted_category"
    )
    assert predictions == sorted(row[:2] for row in products)
    capped_predictions = predict_missing_category(spark, folder, max_training_rows=50)
    assert (
        25 <= capped_predictions.select("predicted_category").distinct().count() <= 50
    )


def test_per_state_freight_model_weight_grows_gradually_with_sample_size(spark):
    rows = [(f"state {n}", 1.0, 20.0) for n in range(1, 61) for _ in range(n)]
    items = make_df(spark, "state string, kilograms double, known_freight double", rows)
    null_state_items = items.selectExpr("NULL", "kilograms", "1.0")
    predictions = with_predicted_freight(
        items.distinct(), fit_freight_models(items.union(null_state_items))
    )
    by_state = dict(collect_sorted(predictions, "state", "predicted_freight"))
    deltas = [by_state[f"state {n + 1}"] - by_state[f"state {n}"] for n in range(1, 60)]
    assert 0 < min(deltas) and max(deltas) < 0.5


def test_every_messy_item_gets_a_freight_prediction(spark, messy_tables, as_if_huge):
    items = collect_sorted(predict_missing_freight(spark, messy_tables))
    _, cleaned = run_sql(messy_tables, build_statement("clean_items"))
    assert_same_rows((row[:3] for row in items), (row[:3] for row in cleaned))
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in items)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_products=[("p1",)], raw_order_items=[("o1", 1, "p1")]
    )
    assert collect_sorted(predict_missing_category(spark, folder)) == [
        ("p1", None, False, None, None)
    ]
    assert collect_sorted(predict_missing_freight(spark, folder)) == [
        ("o1", 1, "p1", None, False, None)
    ]


def test_injected_anomalies_are_ranked_first_with_their_reasons(spark, tmp_path):
    # Synthetic orders: order ID -> (price, amount paid, delivery date).
    orders = {
        f"o{n}": (40 + n % 20, 45 + n % 20, f"01-{5 + n % 4:02}") for n in range(200)
    }
    orders |= {
        "dear": (5000, 5005, "01-06"),
        "short": (50, 1, "01-06"),
        "slow": (50, 55, "03-01"),
    }
    folder = write_tables(
        tmp_path,
        raw_orders=[
            (o, "c", "delivered", "2024-01-01", f"2024-{v[2]}")
            for o, v in orders.items()
        ],
        raw_order_items=[(o, 1, "p", str(v[0]), "5") for o, v in orders.items()],
        raw_payments=[(o, 1, "card", 1, str(v[1])) for o, v in orders.items()],
    )
    flagged = score_order_anomalies(spark, folder).where("needs_review")
    assert collect_sorted(flagged, "review_rank") == [(1,), (2,), (3,)]
    assert collect_sorted(flagged, "order_id", "main_reason") == [
        ("dear", "unit_price"),
        ("short", "paid_vs_billed"),
        ("slow", "delivery_time"),
    ]


def test_every_reconciled_order_is_ranked_once(spark, messy_tables, as_if_huge):
    ranked = score_order_anomalies(spark, messy_tables).orderBy("review_rank").collect()
    _, reconciled = run_sql(messy_tables, build_statement("paid_vs_billed"))
    scores = [row.anomaly_score for row in ranked]
    assert sorted(row.order_id for row in ranked) == sorted(
        row[0] for row in reconciled
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    "query", [predict_missing_category, predict_missing_freight, score_order_anomalies]
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
