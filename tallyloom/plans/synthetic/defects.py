"""Inject deterministic defects into the cleaned exports. Each bucket covers 0.1% of the keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, upper

from tallyloom.operators.synthetic import (
    Corruption,
    build_dimension_from_keys,
    generate_child_rows,
    apply_corruptions,
    with_duplicates,
)
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS
from tallyloom.sources.exports import read_cleaned_export, read_cleaned_with_duplicates

DUPLICATED_ORDERS = range(10)
CHILDLESS_ORDERS = range(30)

ITEM_DEFECTS = (
    Corruption("price", range(8), lambda _: lit(None)),
    Corruption("freight_value", range(8, 12), lambda _: lit(-5)),
    Corruption(
        "product_id", range(12, 22), lambda value: concat(lit("  "), value, lit("  "))
    ),
    Corruption("product_id", range(22, 32), upper),
)

# Fictional locations with inconsistent case and whitespace to exercise the cleaning rules.
DIRTY_LOCATIONS = {
    "customer_city": ("velodrim", "Vila Torquel", " Zanuz Alta", None),
    "customer_state": ("VK", "LQ", "TZ", "OJ", "vk", "lq", None),
}


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned orders with exact duplicate rows added for 1% of order IDs."""
    return with_duplicates(
        read_cleaned_export(spark, folder, ORDERS), "order_id", DUPLICATED_ORDERS
    )


def inject_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Inject nulls, negatives, padding or wrong case into the cleaned items of 3.2% of orders."""
    return apply_corruptions(
        read_cleaned_export(spark, folder, ORDER_ITEMS), "order_id", ITEM_DEFECTS
    )


def expand_children(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one to three numbered child rows per order, leaving 3% of orders with none."""
    order_ids = (
        read_cleaned_with_duplicates(spark, folder, ORDERS)
        .select("order_id")
        .distinct()
    )
    return generate_child_rows(
        order_ids, "order_id", max_children=3, childless=CHILDLESS_ORDERS
    )


def derive_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build a deliberately dirty customer dimension with exactly the customer IDs in the orders."""
    return build_dimension_from_keys(
        read_cleaned_with_duplicates(spark, folder, ORDERS),
        "customer_id",
        DIRTY_LOCATIONS,
    )
