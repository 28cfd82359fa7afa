"""Read exports from a folder of Parquet tables and prepare them for joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import UnreadableSourceError
from tallyloom.operators.cleaning import clean, clean_keeping_duplicates
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.source import Source, prepare_sources
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.files import exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet`."""
    path = f"{folder}/{name}.parquet"
    if not exists(spark, path):
        raise UnreadableSourceError(name, f"{path} does not exist")
    return spark.read.parquet(path)


def read_export(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """Read the raw export `raw_<source name>` and check that it has the required columns."""
    raw_df = read_table(spark, folder, f"raw_{spec.name}")
    spec.require_columns(raw_df.columns)
    return raw_df


def read_exports(
    spark: SparkSession, folder: str, specs: Sequence[SourceSpec] = SOURCES
) -> dict[SourceSpec, DataFrame]:
    """Read raw exports concurrently, defaulting to all five sources."""
    raw_dfs = run_concurrently(
        spark, (partial(read_export, spark, folder, spec) for spec in specs)
    )
    return dict(zip(specs, raw_dfs))


def read_cleaned_export(
    spark: SparkSession, folder: str, spec: SourceSpec
) -> DataFrame:
    """Read and clean an export for filtering or aggregation rather than row-level joins."""
    return clean(read_export(spark, folder, spec), spec)


def read_cleaned_with_duplicates(
    spark: SparkSession, folder: str, spec: SourceSpec
) -> DataFrame:
    """Read and clean an export without deduplicating it, which avoids a shuffle."""
    return clean_keeping_duplicates(read_export(spark, folder, spec), spec)


def load_sources(spark: SparkSession, folder: str, *specs: SourceSpec) -> list[Source]:
    """Read, validate and clean the given exports from a folder."""
    return prepare_sources(read_exports(spark, folder, specs))
