"""Load jobs that validate an export's columns, clean it, write it and log dropped duplicates."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.cleaning import (
    COPY_COUNT_COL,
    repair_and_filter,
    deduplicate_with_counts,
)
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tallyloom.sources.csv_files import refusals_as_errors_of
from tallyloom.sources.exports import read_export, read_exports
from tallyloom.sources.source import Source, sources_from_cleaned
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.files import temporary_folder
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import (
    Store,
    new_scratch_path,
    get_shared_folder,
    workspace,
)

logger = logging.getLogger(__name__)


def load(
    raw: DataFrame,
    spec: SourceSpec,
    output: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Clean an export, write it to `<source name>.parquet` and log its duplicate count.

    Args:
        store: Materializes the typed rows so that only candidate duplicates need to be shuffled.
            When set, the output uses zstd compression to match materialized tables.
    """
    dedup_metrics = Observation()
    output = output or new_scratch_path(raw.sparkSession, "cleaned")
    path = f"{output}/{spec.name}.parquet"
    compression = "zstd" if store else None
    with refusals_as_errors_of(spec):
        deduped = deduplicate_with_counts(raw, spec, store)
        deduped = deduped.observe(
            dedup_metrics, expr(f"sum({COPY_COUNT_COL} - 1) AS n")
        ).drop(COPY_COUNT_COL)
        cleaned = publish(
            repair_and_filter(deduped, spec), path, compression=compression
        )
    logger.info("%s: dropped %d repeated rows", spec.name, dedup_metrics.get["n"] or 0)
    return cleaned


@contextmanager
def loaded_sources(
    spark: SparkSession, exports: Mapping[SourceSpec, DataFrame]
) -> Iterator[list[Source]]:
    """Load exports that are expensive to parse into temporary tables scoped to the `with` block."""
    with temporary_folder(spark, get_shared_folder(spark)) as temp_folder:
        with workspace(spark) as store:
            load_tasks = (
                partial(load, raw, spec, temp_folder, store)
                for spec, raw in exports.items()
            )
            cleaned = run_concurrently(spark, load_tasks)
        yield sources_from_cleaned(dict(zip(exports, cleaned)))


def clean_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load orders: deduplicate, parse ISO timestamps, trim strings and filter to valid statuses."""
    return load(read_export(spark, folder, ORDERS), ORDERS, output)


def clean_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load order items: deduplicate, trim IDs, and set missing amounts and negative prices to 0.

    Negative freight is preserved because it represents a refund or discount.
    """
    return load(read_export(spark, folder, ORDER_ITEMS), ORDER_ITEMS, output)


def clean_payments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load payments: deduplicate, trim strings, and set missing or negative amounts to 0."""
    return load(read_export(spark, folder, PAYMENTS), PAYMENTS, output)


def clean_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load customers: deduplicate, trim strings, and fill and case-normalize city and state."""
    return load(read_export(spark, folder, CUSTOMERS), CUSTOMERS, output)


def clean_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load products: deduplicate, trim strings and fill missing categories with a default label."""
    return load(read_export(spark, folder, PRODUCTS), PRODUCTS, output)


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's row count before and after dropping exact duplicates."""
    return union_by_name(
        deduplicate_with_counts(raw, spec).selectExpr(
            f"'{spec.name}' AS source_name",
            f"coalesce(sum({COPY_COUNT_COL}), 0) AS rows_before",
            "count(*) AS rows_after",
            f"coalesce(sum({COPY_COUNT_COL} - 1), 0) AS duplicates_dropped",
        )
        for spec, raw in read_exports(spark, folder).items()
    )
