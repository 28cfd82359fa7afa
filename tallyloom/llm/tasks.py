"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tallyloom
from tallyloom.storage.files import write_bytes
from tallyloom.storage.scratch import new_scratch_path

# Processing a chunk allocates tens of times its size in temporary arrays.
CHUNK_BYTES = 2**20

# Sending a batch to a worker keeps several copies of it in memory, all outside the JVM heap.
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_MATRIX_CELLS = 2**20
_ARCHIVE = "tallyloom-tasks.zip"
_SHIP_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and set a small Arrow batch size if none is set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _SHIP_LOCK:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(tallyloom.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark distributes itself.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
    write_bytes(spark, path, [buffer.getvalue()])
    sc.addPyFile(path)


def iter_chunks(
    rows: pa.Array | pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator:
    """Yield consecutive slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_chunks(rows[: len(rows) // 2], max_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def iter_row_slices(rows: np.ndarray | pa.RecordBatch, n_cols: int) -> Iterator:
    """Yield consecutive row slices, sized to keep a (slice length x `n_cols`) matrix small."""
    step = _MAX_MATRIX_CELLS // max(n_cols, 1) + 1
    return (rows[start : start + step] for start in range(0, len(rows), step))


def apply_in_chunks(
    func: Callable[[pa.Array], Sequence],
    column: Column,
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `column` in chunks via an Arrow UDF, returning a `return_type` column."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, max_bytes):
                yield pa.array(func(chunk), arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return process_batches.asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, e.g. [2, 3] -> [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
