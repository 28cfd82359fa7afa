"""Inspect a delivery and parse each file using its own header."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    concat_ws,
    count,
    expr,
    when,
)

from tallyloom.functions.numbers import is_integer, is_number
from tallyloom.functions.text import is_missing
from tallyloom.functions.times import parse_time
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.cleaning import typed
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, SOURCES
from tallyloom.sources.delivery import (
    LINE_KEY_COLUMNS,
    Delivery,
    names_by_source,
    get_value_by_header,
)
from tallyloom.sources.exports import read_export, read_table
from tallyloom.sources.spec import ColumnRule, SourceSpec
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Maps the item column names used by other systems to their canonical names.
ITEM_COLUMN_ALIASES = {
    "order no": "order_id",
    "sku": "product_id",
    "unit price": "price",
    "shipping": "freight_value",
}


def _load_delivery(
    spark: SparkSession,
    folder: str,
    spec: SourceSpec,
    aliases: Mapping[str, str] | None = None,
) -> Delivery:
    lines = read_table(spark, folder, "export_lines").where(
        col("source_name") == spec.name
    )
    return Delivery(lines, [spec], aliases)


def _get_typed_records(
    delivery: Delivery, spec: SourceSpec, *extra_cols: Column | str
) -> DataFrame:
    return typed(
        delivery.export(spec, *extra_cols), spec.with_rules(file_name=ColumnRule())
    )


def report_rejected_files(delivery: Delivery, output: str) -> None:
    """Write a report of rejected files and their missing columns to `output`, and log each file."""
    path = f"{output}/rejected_files.parquet"
    rejected_files = publish(
        delivery.files().where("NOT accepted").drop("accepted"), path
    )
    for file in rejected_files.toLocalIterator():
        reason = (
            f"lacks {file.missing_columns}"
            if file.missing_columns
            else "unknown source"
        )
        logger.warning(
            "rejected %s file %s: %s", file.source_name, file.file_name, reason
        )


def validate_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivered file's header against the required columns of its source."""
    return Delivery(read_table(spark, folder, "export_lines")).files()


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List each source's distinct headers and how they differ from its expected schema.

    This reveals schema drift that passes validation, such as a new or missing optional column,
    and shows which aliases `remap_export_columns` needs. Column lists are comma-separated.
    """
    expected = names_by_source({spec: spec.layout.names for spec in SOURCES})
    return (
        Delivery(read_table(spark, folder, "export_lines"))
        .headers()
        .where(expected.isNotNull())
        .groupBy("source_name", "header", "accepted")
        .agg(count("*").alias("n_files"), F.min("file_name").alias("first_file"))
        .select(
            "source_name",
            "first_file",
            "n_files",
            "accepted",
            concat_ws(",", array_except(expected, "header")).alias("absent_columns"),
            concat_ws(",", array_except("header", expected)).alias("extra_columns"),
            (
                array_intersect("header", expected)
                != array_intersect(expected, "header")
            ).alias("reordered"),
        )
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, well-formed records from the accepted item files, resolving columns by name."""
    return _get_typed_records(
        _load_delivery(spark, folder, ORDER_ITEMS), ORDER_ITEMS, *LINE_KEY_COLUMNS
    )


def remap_export_columns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    aliases: Mapping[str, str] = ITEM_COLUMN_ALIASES,
) -> DataFrame:
    """Read item files with aliased or differently cased headers, and report any still rejected.

    `recovered` flags records from files that would have been rejected without the aliases.
    """
    delivery = _load_delivery(spark, folder, ORDER_ITEMS, aliases)
    report_rejected_files(delivery, output or new_scratch_path(spark, "remap"))
    is_recovered = expr("NOT accepted_as_written AS recovered")
    records = _get_typed_records(delivery, ORDER_ITEMS, *LINE_KEY_COLUMNS, is_recovered)
    return records.select(*LINE_KEY_COLUMNS, *ORDER_ITEMS.layout.names, "recovered")


def union_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Union the main orders export with the delivered order files by name, keeping duplicates."""
    storefront = get_value_by_header("storefront").alias("storefront")
    delivered = _get_typed_records(
        _load_delivery(spark, folder, ORDERS), ORDERS, storefront, "file_name"
    )
    order_dfs = [typed(read_export(spark, folder, ORDERS), ORDERS), delivered]
    return union_by_name(order_dfs).select(
        *ORDERS.layout.names, "storefront", "file_name"
    )


def infer_column_types(
    spark: SparkSession, folder: str, min_percent: int = 90
) -> DataFrame:
    """Infer each delivered column's type from all of its values, and count the matches per type.

    The type is the first of long, double and timestamp that matches at least `min_percent` of the
    non-missing values, falling back to string. Files that would be rejected are included.
    """
    value = col("value")
    value_type = (
        when(is_missing(value), "missing")
        .when(
            is_number(value), when(is_integer(value), "integer").otherwise("fraction")
        )
        .when(parse_time(value).isNotNull(), "time")
        .otherwise("text")
    )
    predicates = {
        "n_missing": "kind = 'missing'",
        "n_present": "kind != 'missing'",
        "n_number": "kind IN ('integer', 'fraction')",
        "n_integer": "kind = 'integer'",
        "n_time": "kind = 'time'",
    }
    inferred_type_expr = f"""CASE WHEN n_present = 0 THEN 'string'
        WHEN 100 * n_integer >= {min_percent} * n_present THEN 'long'
        WHEN 100 * n_number >= {min_percent} * n_present THEN 'double'
        WHEN 100 * n_time >= {min_percent} * n_present THEN 'timestamp'
        ELSE 'string' END"""
    return (
        Delivery(read_table(spark, folder, "export_lines"))
        .cells()
        .groupBy("source_name", "column_name", value_type.alias("kind"))
        .count()
        .groupBy("source_name", "column_name")
        .agg(
            *(
                expr(f"sum(IF({pred}, count, 0)) AS {name}")
                for name, pred in predicates.items()
            )
        )
        .withColumn("inferred_type", expr(inferred_type_expr))
    )
