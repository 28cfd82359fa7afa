"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import StorageError
from tallyloom.session import shuffle_partitions
from tallyloom.storage.files import temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    Falls back to a temporary folder only in local mode, when no shared folder is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared folder so that plans can reuse it without recomputing it.

    Coalesces first, so a selective filter over a large scan does not produce many small files.
    """
    spark = frame.sparkSession
    get_shared_folder(spark)
    max_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return frame.coalesce(max_partitions).checkpoint()


def store_in(folder: str, frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write `frame` to a new Parquet table in `folder` and return a DataFrame over that table.

    Prefer this to `materialize` for large results: the data is compressed, and downstream plans
    get size statistics and column pruning.

    Args:
        free_shuffles: Delete the query's shuffle files immediately instead of waiting for garbage
            collection. Ignored if the session already configures shuffle cleanup.
    """
    spark = frame.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    enable_cleanup = (
        free_shuffles and spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    )
    if enable_cleanup:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        if enable_cleanup:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, free_shuffles: bool = False) -> Iterator[Store]:
    """Yield `store_in` bound to a temporary folder that is deleted when the `with` block exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield partial(store_in, folder, free_shuffles=free_shuffles)
