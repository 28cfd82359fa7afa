"""Generate a synthetic e-commerce dataset of any size to run the jobs without real data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, xxhash64

from tallyloom.operators.synthetic import (
    Corruption,
    choose_by_key,
    build_dimension_from_keys,
    generate_child_rows,
    apply_corruptions,
    with_duplicates,
)
from tallyloom.plans.synthetic.defects import (
    CHILDLESS_ORDERS,
    DUPLICATED_ORDERS,
    ITEM_DEFECTS,
    DIRTY_LOCATIONS,
)
from tallyloom.sources.catalog import (
    CATEGORY,
    DELIVERED_AT,
    PURCHASED_AT,
    SOURCES,
    VALID_STATUSES,
)
from tallyloom.sources.spec import SourceSpec

_STATUSES = (*["delivered"] * 10, *VALID_STATUSES, " shipped ", "returned")
_PAYMENT_TYPES = ("card", "card", " card ", "bank_slip", "wallet")
_CATEGORIES = ("lamps", "cookware", "puzzles", "tents", "N/A", None)
_UNPAID_ORDERS = range(950, 1000)
_UNDATED_ORDERS = range(500, 520)


def _seeded_int(upper_bound: int, *seeds: str) -> Column:
    """Hash the SQL expressions in `seeds` to a deterministic integer below `upper_bound`."""
    return expr(f"pmod(xxhash64({', '.join(seeds)}), {max(upper_bound, 1)})")


def _seeded_amount(max_cents: int, *seeds: str) -> Column:
    return ((_seeded_int(max_cents, *seeds) + 100) / 100).cast("decimal(18,2)")


def generate_sample_exports(
    spark: SparkSession, n_orders: int
) -> dict[SourceSpec, DataFrame]:
    """Generate five raw exports with duplicates, nulls, padding, bad values and unmatched orders."""
    minute = expr("INTERVAL 1 MINUTE")
    purchased_at = (
        expr("TIMESTAMP_NTZ '2024-01-01'") + _seeded_int(365 * 24 * 60, "id") * minute
    )
    orders = spark.range(n_orders).select(
        format_string("o%d", "id").alias("order_id"),
        format_string("c%d", _seeded_int(n_orders // 2, "id", "'buyer'")).alias(
            "customer_id"
        ),
        choose_by_key(col("id"), _STATUSES).alias("order_status"),
        purchased_at.alias(PURCHASED_AT),
        (purchased_at + _seeded_int(14 * 24 * 60, "id", "'transit'") * minute).alias(
            DELIVERED_AT
        ),
    )
    order_ids = orders.select("order_id")
    key_cols = ("order_id", "child_no")
    items = generate_child_rows(order_ids, "order_id", 3, CHILDLESS_ORDERS).select(
        "order_id",
        col("child_no").alias("item_number"),
        format_string("p%d", _seeded_int(n_orders // 10, *key_cols)).alias(
            "product_id"
        ),
        _seeded_amount(30_000, *key_cols, "'price'").alias("price"),
        _seeded_amount(3_000, *key_cols, "'freight'").alias("freight_value"),
    )
    payments = generate_child_rows(order_ids, "order_id", 2, _UNPAID_ORDERS).select(
        "order_id",
        col("child_no").alias("payment_number"),
        choose_by_key(xxhash64(*key_cols), _PAYMENT_TYPES).alias("payment_type"),
        _seeded_amount(45_000, *key_cols, "'paid'").alias("payment_value"),
    )
    null_dates = Corruption(PURCHASED_AT, _UNDATED_ORDERS, lambda _: lit(None))
    tables = (
        with_duplicates(
            apply_corruptions(orders, "order_id", [null_dates]),
            "order_id",
            DUPLICATED_ORDERS,
        ),
        apply_corruptions(items, "price", ITEM_DEFECTS),
        payments,
        build_dimension_from_keys(orders, "customer_id", DIRTY_LOCATIONS),
        build_dimension_from_keys(items, "product_id", {CATEGORY: _CATEGORIES}),
    )
    return dict(zip(SOURCES, tables))
