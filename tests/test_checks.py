"""Boundary tests for the data quality checks, using synthetic rows."""

from datetime import date, timedelta

import pytest

from tallyloom.errors import QualityGateError
from tallyloom.plans.checks.amounts import paid_vs_billed, price_outliers
from tallyloom.plans.checks.dates import daily_volume_checks
from tallyloom.plans.checks.gate import quality_gate
from tallyloom.plans.checks.repeats import resubmitted_orders
from tests.support import collect_sorted, write_tables


def test_paid_vs_billed_tolerates_one_cent_difference(spark, tmp_path):
    paid_by_order = {"a": "9.98", "b": "9.99", "c": "10.01", "d": "10.02"}
    folder = write_tables(
        tmp_path,
        raw_orders=[(order_id, "c", "shipped") for order_id in paid_by_order],
        raw_order_items=[(order_id, 1, "p", "8", "2") for order_id in paid_by_order],
        raw_payments=[
            (order_id, 1, "card", 1, amount)
            for order_id, amount in paid_by_order.items()
        ],
    )
    statuses = [row[-1] for row in collect_sorted(paid_vs_billed(spark, folder))]
    assert statuses == ["underpaid", "balanced", "balanced", "overpaid"]


def test_price_outliers_require_five_prices_and_over_tenfold_deviation_from_median(
    spark, tmp_path
):
    prices = {
        "p": ["0", "0.99", "1", "10", "20", "100", "100.01"],
        "rare": ["1", "1", "1", "999"],
    }
    items = [
        ("o", n, key, price) for key in prices for n, price in enumerate(prices[key])
    ]
    outliers_df = price_outliers(spark, write_tables(tmp_path, raw_order_items=items))
    assert collect_sorted(
        outliers_df, "item_number", "median_price", "n_prices", "direction"
    ) == [
        (1, 10, 6, "low"),
        (6, 10, 6, "high"),
    ]


def test_resubmission_requires_same_items_within_ten_minutes(spark, tmp_path):
    orders = {
        "a": ("10:00:00", "ppq"),
        "other": ("10:05:00", "pqq"),
        "b": ("10:10:00", "qpp"),
        "late": ("10:20:00.000001", "pqp"),
    }
    folder = write_tables(
        tmp_path,
        raw_orders=[
            (o, "c", "shipped", f"2024-01-01 {time}") for o, (time, _) in orders.items()
        ],
        raw_order_items=[
            (o, *item, "1") for o in orders for item in enumerate(orders[o][1])
        ],
    )
    assert collect_sorted(resubmitted_orders(spark, folder)) == [
        ("b", "a", "c", 600, 3)
    ]


def test_daily_volume_flags_drops_and_spikes_but_not_normal_variation(spark, tmp_path):
    counts = [100, 110, 85, 0, 0, 0, 0, 120, 220, 40]
    days = [
        date(2024, 1, 1) + timedelta(n)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    orders = [(f"o{n}", "c", "shipped", str(day)) for n, day in enumerate(days)]
    results = collect_sorted(
        daily_volume_checks(spark, write_tables(tmp_path, raw_orders=orders))
    )
    expected = [*["normal"] * 3, *["low"] * 4, "normal", "high", "low"]
    assert [row[-1] for row in results] == expected


def test_quality_gate_passes_typical_exports(spark, medium_tables):
    assert quality_gate(spark, medium_tables, strict=True).count() == 17


def test_quality_gate_rejects_truncated_export(spark, tmp_path):
    payments = [(f"o{n}", 1, "card") for n in range(10)]
    orders = [(f"o{n}", "c", "shipped") for n in range(8)]
    folder = write_tables(
        tmp_path, raw_orders=orders, raw_payments=payments, raw_customers=["c"]
    )
    with pytest.raises(QualityGateError, match="limit: no_parent in payments_orders$"):
        quality_gate(spark, folder, strict=True)
    assert quality_gate(spark, folder, {"no_parent": 20}).where("NOT passed").isEmpty()
