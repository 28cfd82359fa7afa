"""Import CSV files into the input tables used by queries, so that they are parsed only once."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from tallyloom.functions.numbers import parse_whole_number
from tallyloom.functions.text import (
    deduplicate_column_names,
    is_present,
    quoted,
    text_array,
)
from tallyloom.functions.times import format_timestamp_micros, parse_time
from tallyloom.operators.aggregates import union_with_labels
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import AUXILIARY_TABLES, SOURCES
from tallyloom.sources.csv_files import (
    list_csv_exports,
    read_csv_exports,
    read_delivery_lines,
    refusals_as_errors_of,
)
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.files import exists
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import Store, workspace

logger = logging.getLogger(__name__)


def import_exports(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Import a folder's five CSV exports, category lookup and feeds as raw tables.

    Strings and extra columns pass through unchanged. Integers may be formatted like `2.0`.
    Records with a number or timestamp that cannot be cast to its column type are diverted in full
    to `import_quarantine.parquet`. All files are parsed before anything in `output` is overwritten.

    If the lookup or a feed is missing, its table in `output` is kept, or created empty if there is
    none. Returns the rows read back after import, as `table_name` and a string array of `cells`.

    Raises:
        UnreadableSourceError: An export is missing, has invalid quoting or has too many fields.
        MissingColumnsError: An export is missing required columns.
    """
    specs = [
        *SOURCES,
        *(spec for spec in AUXILIARY_TABLES if list_csv_exports(spark, folder, spec)),
    ]
    exports = read_csv_exports(spark, folder, specs).items()
    with workspace(spark) as store:
        parsed_dfs = run_concurrently(
            spark, (partial(_read, raw, spec, store) for spec, raw in exports)
        )
        parsed_by_table = dict(zip(map(table_name, specs), parsed_dfs))
        tables = run_concurrently(
            spark,
            (
                partial(_import_table, *entry, output)
                for entry in parsed_by_table.items()
            ),
        )
        invalid_dfs = {
            name: df.where("misfits != ''").drop("row")
            for name, df in parsed_by_table.items()
        }
        publish(
            union_with_labels("table_name", invalid_dfs),
            f"{output}/import_quarantine.parquet",
        )
    for spec in AUXILIARY_TABLES:
        if not exists(spark, path := f"{output}/{spec.name}.parquet"):
            spark.range(0).to(spec.layout).write.parquet(path)
    return union_with_labels(
        "table_name", dict(zip(parsed_by_table, map(_to_string_arrays, tables)))
    )


def table_name(spec: SourceSpec) -> str:
    """Return the name of the target table for an export."""
    return f"raw_{spec.name}" if spec in SOURCES else spec.name


def _parse_field(raw_col: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return parse_whole_number(raw_col).try_cast(field.dataType)
    return parse_time(raw_col) if field.dataType == TimestampNTZType() else raw_col


def _read(raw: DataFrame, spec: SourceSpec, store: Store) -> DataFrame:
    """Parse each record into a typed `row` struct.

    `misfits` lists the columns that failed to parse. If any did, `record` holds the raw values.
    """
    raw_cols = {name: F.col(quoted(name)) for name in raw.columns}
    null_col = lit(None).cast("string")
    values = {
        field.name: _parse_field(raw_cols.get(field.name, null_col), field)
        for field in spec.layout
    }
    typed_names = [
        f.name for f in spec.layout if f.name in raw_cols and f.dataType != StringType()
    ]
    invalid_cols = (
        when(is_present(raw_cols[name]) & values[name].isNull(), name)
        for name in typed_names
    )
    values |= {
        name: raw_col for name, raw_col in raw_cols.items() if name not in values
    }
    row = struct(
        *(
            values[old].alias(new)
            for old, new in zip(values, deduplicate_column_names(values))
        )
    )
    record = map_from_arrays(text_array(raw_cols), array(*raw_cols.values()))
    parsed_df = raw.select(row, concat_ws(",", *invalid_cols), record).toDF(
        "row", "misfits", "record"
    )
    with refusals_as_errors_of(spec):
        return store(
            parsed_df.withColumn("record", expr("if(misfits != '', record, NULL)"))
        )


def _import_table(name: str, read: DataFrame, output: str) -> DataFrame:
    table = publish(
        read.where("misfits = ''").select("row.*"), f"{output}/{name}.parquet"
    )
    total, valid = read.count(), table.count()
    logger.info(
        "%s: read %d records, stored %d, quarantined %d",
        name,
        total,
        valid,
        total - valid,
    )
    return table


def _to_string_arrays(table: DataFrame) -> DataFrame:
    columns = (
        (F.col(quoted(name)), dtype == "timestamp_ntz") for name, dtype in table.dtypes
    )
    string_cols = (
        format_timestamp_micros(col) if is_timestamp else col.cast("string")
        for col, is_timestamp in columns
    )
    return table.select(array(*string_cols).alias("cells"))


def import_delivery(spark: SparkSession, folder: str, output: str) -> None:
    """Import a folder of heterogeneous CSV files into `export_lines`, one row per line."""
    publish(read_delivery_lines(spark, folder), f"{output}/export_lines.parquet")
