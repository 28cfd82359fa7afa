"""Load all columns of a delivery, inferring numeric types for storage and comparison."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyloom.functions.text import deduplicate_column_names, quoted
from tallyloom.operators.aggregates import union_with_labels
from tallyloom.operators.inferred_types import with_inferred_types
from tallyloom.plans.loading.loads import load
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.delivery import Delivery, get_value_by_header
from tallyloom.sources.exports import read_table
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.scratch import Store, new_scratch_path, workspace

logger = logging.getLogger(__name__)

_COLUMN_STATS_SCHEMA = (
    "array<struct<column_name: string, stored_type: string,"
    " n_rows: long, n_null: long, n_distinct: long, total: double>>"
)
_SUM_EXPRS_BY_TYPE = {
    "long": "sum(CAST({} AS DECIMAL(28)))",
    "double": "sum({})",
    "string": "NULL",
}


def load_inferred_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean a delivery into one table per source, inferring the types of undeclared columns.

    Accepted files are unioned by name, keeping every column that appears in any of them. Malformed
    records and repeated headers are skipped. Casting precedes deduplication, so `1` and `1.0` are
    duplicates. Returns the stored type and control totals of each undeclared column.
    """
    output = output or new_scratch_path(spark, "typed-delivery")
    delivery = Delivery(read_table(spark, folder, "export_lines"))
    accepted = delivery.headers().where("accepted")
    columns = sorted(
        accepted.select("source_name", explode("header")).distinct().collect()
    )
    with workspace(spark) as store:
        load_tasks = (
            partial(
                _load_source,
                delivery,
                spec,
                [c for s, c in columns if s == spec.name],
                store,
                output,
            )
            for spec in SOURCES
        )
        stats_dfs = run_concurrently(spark, load_tasks)
    return union_with_labels(
        "source_name", dict(zip((spec.name for spec in SOURCES), stats_dfs))
    )


def _load_source(
    delivery: Delivery,
    spec: SourceSpec,
    delivered: list[str],
    store: Store,
    output: str,
) -> DataFrame:
    schema_cols = [
        name for name in spec.layout.names if name in (*spec.required, *delivered)
    ]
    headers = list(dict.fromkeys(schema_cols + delivered))
    header_by_name = dict(zip(deduplicate_column_names(headers), headers))
    row = struct(
        *(
            get_value_by_header(header).alias(name)
            for name, header in header_by_name.items()
        )
    )
    records = delivery.records().where(
        (col("source_name") == spec.name) & col("accepted")
    )
    is_loadable = expr("well_formed AND fields != header")
    parsed_df = store(records.select(when(is_loadable, row).alias("row")))
    logger.info(
        "%s: skipped %d records", spec.name, parsed_df.where("row IS NULL").count()
    )

    undeclared_cols = spec.undeclared(header_by_name)
    raw = with_inferred_types(
        parsed_df.where("row IS NOT NULL").select("row.*"), undeclared_cols
    )
    table = load(raw, spec, output)
    stats = []
    for name in undeclared_cols:
        column = quoted(name)
        dtype = table.schema[name].dataType.typeName()
        count_exprs = [
            "count(*)",
            f"count_if({column} IS NULL)",
            f"count(DISTINCT {column})",
        ]
        totals = map(
            expr, [*count_exprs, f"double({_SUM_EXPRS_BY_TYPE[dtype].format(column)})"]
        )
        stats.append(struct(lit(header_by_name[name]), lit(dtype), *totals))
    summary = table.agg(
        count("*"), array(*stats).cast(_COLUMN_STATS_SCHEMA).alias("figures")
    )
    return summary.select(inline("figures"))
