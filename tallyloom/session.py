"""Start a Spark session, ask it about sizes, and run independent jobs side by side in it."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# No result depends on these; they save time and disk space, and keep the job quiet.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM never compiles a longer method, which a very wide export would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# This many narrow rows take a few hundred megabytes while a task sorts or groups them.
ROWS_PER_TASK = 400_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, on whatever master Spark is configured for."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tallyloom").config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Change settings of the session for the length of a `with` block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a handful of independent Spark actions at once and return their results in order.

    One action's last stragglers then overlap with the next action's work. The threads inherit the
    caller's job group and tags. All actions have ended by the time that an error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that a shuffle starts out with in this session."""
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Enough tasks for each to get at most `ROWS_PER_TASK`, or None if Spark's own choice does."""
    needed = math.ceil(n_rows / ROWS_PER_TASK)
    usual = shuffle_partitions(spark)
    if needed <= min(usual, spark.sparkContext.defaultParallelism):
        return None
    return max(needed, usual)


def estimate_input_bytes(frame: DataFrame) -> int:
    """The size of all that `frame` reads: exact for files, else Spark's estimate. Runs no job."""
    inputs = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(n).computeStats().sizeInBytes() for n in range(inputs.size())
    )
