"""Product repairs: category translation and item price interpolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnotnull

from tallyloom.functions.text import tidied
from tallyloom.operators.ordered import OrderedGroups, interpolate
from tallyloom.operators.skew import LookupTable, find_hot_keys
from tallyloom.session import estimate_task_count
from tallyloom.sources.catalog import (
    CATEGORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import (
    load_sources,
    read_cleaned_export,
    read_cleaned_with_duplicates,
    read_table,
)
from tallyloom.sources.spec import MoneyRule

ITEMS_WITH_NULLABLE_PRICE = ORDER_ITEMS.with_rules(price=MoneyRule(floor=0))


def with_translation(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English `category`, falling back to the original label, and a `translated` flag.

    The lookup table is maintained manually, so it is normalized first: entries with an empty label
    or translation are dropped, and the smallest translation is used if a label has several.
    """
    lookup_df = (
        translations.select(tidied(col(CATEGORY)), tidied(col("category_english")))
        .toDF(CATEGORY, "english")
        .where(f"{CATEGORY} != '' AND english != ''")
        .groupBy(CATEGORY)
        .agg(F.min("english").alias("category"))
    )
    columns = {
        "category": coalesce("category", CATEGORY),
        "translated": isnotnull("category"),
    }
    return LookupTable(lookup_df, CATEGORY).attach(products).withColumns(columns)


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cleaned product with its category in English, where a translation exists."""
    products = read_cleaned_export(spark, folder, PRODUCTS).select(
        "product_id", CATEGORY
    )
    return with_translation(
        products, read_table(spark, folder, "category_translations")
    )


def interpolate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate missing item prices from the product's adjacent sales instead of filling with 0.

    Returns every item that has a product and a dated order, numbered by `seq` in purchase order.
    """
    [items] = load_sources(spark, folder, ITEMS_WITH_NULLABLE_PRICE)
    num_partitions = estimate_task_count(spark, items.raw.count())
    items = items.spread_over(num_partitions)
    orders = read_cleaned_with_duplicates(spark, folder, ORDERS)
    if num_partitions and not any(find_hot_keys((orders, "order_id"))):
        orders = orders.repartition(num_partitions, "order_id")
    purchase_times = (
        orders.groupBy("order_id")
        .agg(F.min(PURCHASED_AT).alias("purchase_time"))
        .where("purchase_time IS NOT NULL")
    )
    sort_cols = ("purchase_time", "order_id", "item_number", "price")
    sales = items.where("product_id IS NOT NULL").join(
        purchase_times, "order_id", "inner"
    )
    by_product = OrderedGroups.of(
        sales.select("product_id", *sort_cols),
        ["product_id"],
        [asc_nulls_last(name) for name in sort_cols],
        items.hot("product_id"),
        num_partitions,
    )
    return interpolate(by_product, "price").select(
        "product_id", "seq", *sort_cols, "interpolated"
    )
