"""Approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tallyloom.functions.text import MISSING_MARKERS
from tallyloom.operators.sketches import find_frequent_values, estimate_money_quantiles
from tallyloom.plans.profiling.estimates import (
    approx_hot_keys,
    approx_key_coverage,
    approx_order_value_quantiles,
)
from tallyloom.sources.catalog import RELATIONSHIPS
from tallyloom.statements import build_statement
from tests.support import make_df, collect_sorted, run_sql


@pytest.fixture(params=["medium_tables", "messy_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def count_keys(folder, spec, column):
    _, rows = run_sql(folder, f"SELECT {column} FROM raw_{spec.name}")
    return Counter(key.strip() for (key,) in rows if key and key not in MISSING_MARKERS)


def test_key_coverage(spark, folder):
    estimates = {row.link: row for row in approx_key_coverage(spark, folder).collect()}
    assert estimates.keys() == RELATIONSHIPS.keys()
    for name, (child, parent) in RELATIONSHIPS.items():
        child_counts, parent_counts = (
            count_keys(folder, spec, parent.key) for spec in (child, parent)
        )
        row = estimates[name]
        assert row.child_rows == child_counts.total()
        assert row.child_keys == pytest.approx(len(child_counts), rel=0.05, abs=2)
        assert row.parent_keys == pytest.approx(len(parent_counts), rel=0.05, abs=2)
        tolerance = max(0.1 * len(child_counts | parent_counts), 2)
        assert row.shared_keys == pytest.approx(
            len(child_counts & parent_counts), abs=tolerance
        )
        assert 0 <= row.shared_keys <= min(row.child_keys, row.parent_keys)


def assert_reports_hot_keys(estimates, exact_counts):
    total = exact_counts.total()
    hot_keys = {key for key, n in exact_counts.items() if n >= 0.01 * total}
    assert hot_keys <= {row.key_value for row in estimates}
    for row in estimates:
        assert row.total_rows == total
        assert exact_counts[row.key_value] >= 0.005 * total
        assert abs(row.estimated_rows - exact_counts[row.key_value]) <= 0.005 * total


def test_hot_keys(spark, folder):
    rows = approx_hot_keys(spark, folder).collect()
    for child, parent in RELATIONSHIPS.values():
        estimates = [row for row in rows if row[:2] == (child.name, parent.key)]
        assert_reports_hot_keys(estimates, count_keys(folder, child, parent.key))


def test_finds_frequent_values_when_sketch_capacity_is_exceeded(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "CASE WHEN id < 2000 THEN -1 WHEN id % 98 = 0 THEN -2 WHEN id % 201 = 0 THEN -3 ELSE id END"
    )
    exact_counts = Counter(str(row[0]) for row in df.collect())
    assert_reports_hot_keys(find_frequent_values(df, 0.0075).collect(), exact_counts)


def test_order_value_quantiles(spark, folder):
    reconciled_sql = build_statement("reconciled_orders")
    _, rows = run_sql(
        folder, f"SELECT customer_state, total_paid FROM ({reconciled_sql})"
    )
    estimates = approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row[0] for row in estimates) == sorted(
        {state for state, _ in rows} - {None}
    )
    for row in estimates:
        amounts = sorted(
            amount for state, amount in rows if state == row.customer_state
        )
        assert row.n_rows == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.005 * len(amounts) + 1
                for rank in ranks
            )


def test_quantile_exceeding_double_precision_matches_an_input_value(spark):
    large_amount = Decimal("9999999999999999.97")
    df = make_df(
        spark,
        "key string, paid decimal(28,2)",
        [("a", Decimal(1)), ("a", large_amount)],
    )
    quantiles_df = estimate_money_quantiles(
        df, "key", "paid", {"low": 0.1, "high": 0.9}
    )
    assert collect_sorted(quantiles_df) == [("a", 2, 1, large_amount)]
