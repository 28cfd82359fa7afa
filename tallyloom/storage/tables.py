"""Parquet tables partitioned by batch, for streaming and incremental jobs.

A batch is visible only once its commit marker exists, and a committed batch is never rewritten. A
job that stops at any point can therefore replay its last batch without losing or duplicating rows,
and readers never see a partial batch. Each table must have a single writer.

A table deletes superseded folders only if it wrote them in the current run. Superseded folders from
earlier runs are never read again and are left to a retention policy.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyloom.errors import StorageError
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.skew import LookupTable
from tallyloom.storage.files import (
    CreatedFolderTracker,
    exists,
    list_names,
    read_text,
    write_lines,
)
from tallyloom.storage.keys import (
    BUCKET,
    SLOT,
    KeySet,
    should_use_data_skipping,
    build_keyed_writer,
)
from tallyloom.storage.scratch import materialize

BATCH_ID_COLUMN = "batch_id"

_IS_TOMBSTONE = "is_tombstone"
_OWN_BATCH = "own_batch_id"


class AppendTable:
    """An append-only table written in batches. Batch ids must increase but may have gaps.

    Setting `key` enables data skipping for key lookups. To support this, large batches are
    shuffled into buckets, unless `read_whole` indicates that the table is usually scanned in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str | None = None,
        read_whole: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._key = key
        self._read_whole = read_whole
        self._layout: dict | None = None
        self._committed: set[int] = set()
        self._own = CreatedFolderTracker(spark)

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{BATCH_ID_COLUMN}={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._path(batch_id)}/_COMMITTED"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        if batch_id not in self._committed and exists(
            self._spark, self._marker(batch_id)
        ):
            self._committed.add(batch_id)
        return batch_id in self._committed

    def batch_ids(self, after: int = -1) -> list[int]:
        """Return the committed batch ids greater than `after`, in ascending order."""
        name_parts = (
            name.partition("=") for name in list_names(self._spark, self._folder)
        )
        listed_ids = (
            int(value) for prefix, _, value in name_parts if prefix == BATCH_ID_COLUMN
        )
        return sorted(
            batch_id
            for batch_id in listed_ids
            if batch_id > after and self.has(batch_id)
        )

    def last_batch_id(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max(self.batch_ids(), default=-1)

    def append(self, batch_id: int, df: DataFrame, may_be_large: bool = False) -> None:
        """Write and commit `df` as this batch. Does nothing if the batch is already committed.

        The first batch defines the schema; columns missing from later batches read as null. Batch
        0 is the initial load and is always treated as potentially large.
        """
        if self.has(batch_id):
            return
        path = self._path(batch_id)
        is_bulk = may_be_large or batch_id == 0
        self._own.make(path)
        allow_bucketing = is_bulk and not self._read_whole
        writer = (
            build_keyed_writer(df, self._key, allow_bucketing)
            if self._key
            else df.write
        )
        if is_bulk:
            writer = writer.option("compression", "zstd")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
        write_lines(self._spark, f"{path}/_COLUMNS", [df.schema.json()])
        write_lines(self._spark, self._marker(batch_id))

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches, skipping any that were not written in the current run."""
        for batch_id in batch_ids:
            self._own.remove(self._path(batch_id))

    def read_batches(
        self, batch_ids: list[int] | None = None, only: KeySet | None = None
    ) -> DataFrame:
        """Read the given batches and keys (all by default), including `BATCH_ID_COLUMN`."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise StorageError(f"{self._folder} holds no committed batch")
        if self._layout is None:
            first_batch_path = self._path(self.batch_ids()[0])
            self._layout = json.loads(
                read_text(self._spark, f"{first_batch_path}/_COLUMNS")
            )
        schema = StructType.fromJson(self._layout)
        for name in (
            (SLOT, BATCH_ID_COLUMN, BUCKET) if self._key else (BATCH_ID_COLUMN,)
        ):
            schema.add(name, "integer")
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        df = reader.parquet(*map(self._path, batch_ids))
        return (only.fetch(df) if only else df).drop(SLOT, BUCKET)

    def keys_of(self, batch_ids: list[int]) -> KeySet:
        """Return the distinct keys in the given batches."""
        return KeySet(self.read_batches(batch_ids).select(self._key))

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Read all committed rows, optionally filtered to the keys in `only`."""
        return self.read_batches(only=only).drop(BATCH_ID_COLUMN)

    def narrowed_to(self, referencing_df: DataFrame) -> DataFrame:
        """Prefilter to the join keys in `referencing_df`. Small tables are returned unfiltered."""
        full_df = self.read()
        if not should_use_data_skipping(full_df):
            return full_df
        return materialize(self.read(KeySet(referencing_df.select(self._key))))


class HistoryTable:
    """The full row history of each key, compacted periodically to keep the folder count low.

    With `merge_every` set to 16, every 16 batches are compacted into one folder, every 16 of those
    into another, and so on. Each row is rewritten only a few times, and batch 0 is never rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, merge_every: int = 16
    ):
        self._merge_every = merge_every
        self._single = AppendTable(spark, f"{folder}/single", key)
        self._merged = AppendTable(spark, f"{folder}/merged", key)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Compact earlier batches if due, then commit `df` unless this batch is already committed."""
        prev_id = batch_id - 1
        if (
            prev_id > 0
            and prev_id % self._merge_every == 0
            and not self._merged.has(prev_id)
        ):
            merged_ids, single_ids = self._folders(after=prev_id - self._span(prev_id))
            if merged_ids or single_ids:
                merged_df = self._read(merged_ids, single_ids).withColumnRenamed(
                    BATCH_ID_COLUMN, _OWN_BATCH
                )
                self._merged.append(prev_id, merged_df, may_be_large=True)
                self._merged.discard(merged_ids)
                self._single.discard(single_ids)
        self._single.append(batch_id, df)

    def keys_of(self, batch_id: int) -> KeySet:
        """Return the distinct keys in the given batch, which should be the latest one."""
        return self._single.keys_of([batch_id])

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Read all rows with their `BATCH_ID_COLUMN`, optionally filtered to the keys in `only`."""
        return self._read(*self._folders(after=-1), only)

    def _span(self, end_id: int) -> int:
        """Return the number of batches in the compacted folder that ends at `end_id`."""
        span = self._merge_every
        while end_id % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span

    def _folders(self, after: int) -> tuple[list[int], list[int]]:
        """Return the compacted and single-batch folder ids covering each later batch exactly once."""
        spans: list[range] = []
        for end_id in reversed(self._merged.batch_ids(after)):
            if not spans or end_id not in spans[-1]:
                spans.append(range(end_id - self._span(end_id) + 1, end_id + 1))
        single_ids = [
            n for n in self._single.batch_ids(after) if not any(n in s for s in spans)
        ]
        return [span[-1] for span in spans], single_ids

    def _read(
        self, merged_ids: list[int], single_ids: list[int], only: KeySet | None = None
    ) -> DataFrame:
        dfs = (
            [self._single.read_batches(single_ids, only)]
            if single_ids or not merged_ids
            else []
        )
        if merged_ids:
            merged_df = self._merged.read_batches(merged_ids, only).drop(
                BATCH_ID_COLUMN
            )
            dfs.append(merged_df.withColumnRenamed(_OWN_BATCH, BATCH_ID_COLUMN))
        return union_by_name(dfs)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, so its cost is independent of table size; readers apply these
    changes to the latest snapshot. To keep reads cheap, a new snapshot is written every
    `snapshot_every` batches. The previous snapshot is retained for in-flight readers. Set
    `read_whole` for a table that is usually scanned in full, to skip bucketing its snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        snapshot_every: int = 32,
        read_whole: bool = False,
    ):
        self._key = key
        self._snapshot_every = snapshot_every
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", key, read_whole)
        self._changes = AppendTable(spark, f"{folder}/changes", key)

    def last_batch_id(self) -> int:
        """Return the id of the latest batch applied to the table, or -1 if there is none."""
        snapshot_id = self._snapshots.last_batch_id()
        return max(self._changes.batch_ids(after=snapshot_id), default=snapshot_id)

    def create(self, df: DataFrame) -> None:
        """Write `df` as batch 0 unless the table exists. Duplicate and null keys are allowed."""
        if self.last_batch_id() < 0:
            self._snapshots.append(0, df)

    def upsert(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace the stored rows for every key in `df` or `cleared` with the rows in `df`."""
        changes = [df.withColumn(_IS_TOMBSTONE, lit(False))]
        if cleared is not None:
            changes.append(cleared.selectExpr(self._key, f"true AS {_IS_TOMBSTONE}"))
        self._changes.append(batch_id, union_by_name(changes))
        prev_snapshot_id = self._snapshots.last_batch_id()
        pending_ids = self._changes.batch_ids(after=prev_snapshot_id)
        if len(pending_ids) >= self._snapshot_every:
            self._snapshots.append(pending_ids[-1], self.read(), may_be_large=True)
            self._snapshots.discard(
                n for n in self._snapshots.batch_ids() if n < prev_snapshot_id
            )
            self._changes.discard(
                n for n in self._changes.batch_ids() if n <= prev_snapshot_id
            )

    def _parts(self, only: KeySet | None) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return the latest snapshot and later changes, each as a list of at most one DataFrame."""
        snapshot_id = self._snapshots.last_batch_id()
        pending_ids = self._changes.batch_ids(after=snapshot_id)
        snapshot = (
            [self._snapshots.read_batches([snapshot_id], only)]
            if snapshot_id >= 0
            else []
        )
        changes = (
            [self._changes.read_batches(pending_ids, only)]
            if pending_ids or not snapshot
            else []
        )
        return snapshot, changes

    def history(self, only: KeySet | None = None) -> DataFrame:
        """Read the current rows plus some superseded ones. Cheaper than `read`, which merges them."""
        snapshot, changes = self._parts(only)
        return union_by_name(snapshot + changes).drop(BATCH_ID_COLUMN, _IS_TOMBSTONE)

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`."""
        snapshot, changes = self._parts(only)
        if not changes:
            return snapshot[0].drop(BATCH_ID_COLUMN)
        last_change_df = (
            changes[0]
            .groupBy(self._key)
            .agg(
                F.min(BATCH_ID_COLUMN).alias("_first_change"),
                F.max(BATCH_ID_COLUMN).alias("_last_change"),
            )
            # Without a snapshot, a key that appears in only one batch has no rows to replace.
            .where("true" if snapshot else "_first_change < _last_change")
            .drop("_first_change")
        )
        return (
            LookupTable(last_change_df, self._key)
            .attach_to_few(union_by_name(snapshot + changes))
            .where(
                f"{BATCH_ID_COLUMN} >= coalesce(_last_change, 0) AND {_IS_TOMBSTONE} IS NOT TRUE"
            )
            .drop(BATCH_ID_COLUMN, _IS_TOMBSTONE, "_last_change")
        )
