"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import SparkSession

_LINES_PER_WRITE = 1000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write a file in chunks, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str] = ()) -> None:
    """Write or overwrite a UTF-8 text file, batching lines to limit memory use."""
    encoded_lines = (f"{line}\n".encode() for line in lines)
    write_bytes(
        spark,
        path,
        iter(lambda: b"".join(islice(encoded_lines, _LINES_PER_WRITE)), b""),
    )


class CreatedFolderTracker:
    """Tracks the folders it creates so that cleanup never deletes a pre-existing folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> None:
        """Create a folder if it does not exist."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not file_system.exists(hadoop_path):
            file_system.mkdirs(hadoop_path)
            self._made.add(path)

    def remove(self, path: str) -> None:
        """Recursively delete a folder, but only if `make` created it."""
        if path in self._made:
            self._made.remove(path)
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete only that folder on exit."""
    folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    tracker = CreatedFolderTracker(spark)
    tracker.make(folder)
    try:
        yield folder
    finally:
        tracker.remove(folder)
