"""Helpers for writing small input datasets and comparing results with the reference SQL."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import FixtureRequest

from tallyloom.session import session_settings
from tallyloom.sources.catalog import (
    EXPORT_LINES_SCHEMA,
    LATE_PAYMENTS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    SOURCES,
)
from tallyloom.storage.files import write_lines

TABLE_SCHEMAS = {
    **{f"raw_{spec.name}": spec.layout for spec in SOURCES},
    "category_translations": (
        StructType()
        .add("product_category_name", "string")
        .add("category_english", "string")
    ),
    "order_updates": ORDER_UPDATES_SCHEMA,
    "late_payments": LATE_PAYMENTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_multi_file_tables(
    folder: Path, num_files: int, **rows: Sequence[Sequence]
) -> str:
    """Write each table as a directory of part files so that multiple tasks read it."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for file_index in range(num_files):
            part = make_arrow_table(schema, rows[name][file_index::num_files])
            pq.write_table(part, table_dir / f"{file_index}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in `folder`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `folder` and return the column names and rows."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, optionally selecting `columns`."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_nulls_first)


def _nulls_first(values: Sequence) -> list[tuple]:
    return [
        (v is not None, _nulls_first(v) if isinstance(v, list) else v) for v in values
    ]


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], context: str = ""
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    if len(actual) == len(expected) and all(
        a == e or (len(a) == len(e) and all(map(_is_close, a, e)))
        for a, e in zip(actual, expected)
    ):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows instead of {len(expected)} {context}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nabsent: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as `sql` run on the tables in `folder`."""
    expected_columns, expected_rows = run_sql(folder, sql)
    assert df.columns == expected_columns
    assert_same_rows(collect_sorted(df), expected_rows, f"over {folder}")


def run_queries_concurrently(
    request: FixtureRequest, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Run the query of each selected test that uses the calling fixture; return futures by name.

    Spark is mostly idle on small tables, so the queries run concurrently.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def planned_as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: detect hot keys, disable broadcasts and partition coalescing."""
    thresholds = {
        "SMALL_TABLE_BYTES": 0,
        "MIN_SAMPLED_ROWS": 1,
        "MAX_BROADCAST_BYTES": -1,
        "_sample_fraction": lambda _: 1.0,
    }
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        patch.multiple("tallyloom.operators.skew", **thresholds),
        patch("tallyloom.sources.source.NARROW_OVER_BYTES", 0),
        patch("tallyloom.storage.keys.SKIP_OVER_BYTES", 0),
        session_settings(spark, settings),
    ):
        yield


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of each task run in the block.

    Metrics are read from an event log written to `folder`, which must not already exist.
    """
    folder.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (folder / "events").read_text(encoding="utf-8").split("\n")[:-1]
    )
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def count_rows_read(metrics: Iterable[dict]) -> int:
    """Return the total number of records the tasks read from files."""
    return sum(task["Input Metrics"]["Records Read"] for task in metrics)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(batch_folder: str) -> Iterator[None]:
    """Raise `Stopped` after a batch's data is written but before its commit marker is.

    Applies to the batch whose path ends with `batch_folder`.
    """

    def fail_on_commit_marker(
        spark: SparkSession, path: str, lines: Iterable[str] = ()
    ) -> None:
        if path.endswith(f"{batch_folder}/_COMMITTED"):
            raise Stopped(path)
        write_lines(spark, path, lines)

    with patch("tallyloom.storage.tables.write_lines", fail_on_commit_marker):
        yield
