"""Cluster stored rows by key so that key lookups can skip unrelated data.

A key's *slot* is its hash modulo `SLOTS`. Rows are sorted by slot within each file, so Parquet can
skip the pages and row groups of other slots. Large tables are also partitioned by *bucket*, a range
of slots, so partition pruning avoids opening most files.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, least, lit, pmod, xxhash64

from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.skew import LookupTable
from tallyloom.session import estimate_input_bytes
from tallyloom.storage.scratch import materialize

SLOT, BUCKET = "key_slot", "key_bucket"
SLOTS, BUCKETS = 2**20, 2**8

# Up to these sizes, bucketing and data skipping cost more than they save. Results are unaffected.
BUCKET_OVER_BYTES = 2**30
SKIP_OVER_BYTES = 16 * 2**20

# Larger key sets are fetched in multiple passes. Above the slot limit, no IN filter is applied.
KEY_BYTES_PER_PASS = 48 * 2**20
MAX_LISTED_SLOTS = 2**15

# Passes run sequentially and each scans all keys, so above this limit a join is faster.
MAX_PASSES = 3

_ANY_BUCKET = -1
_BULK_READ_FRACTION = 1 / 8
_SLOTS_PER_BUCKET = SLOTS // BUCKETS
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.row.count.limit": 2000,
}


def _hash_slot(key: str) -> Column:
    return pmod(xxhash64(col(key).cast("string")), SLOTS).cast("int")


def build_keyed_writer(
    rows: DataFrame, key: str, may_be_large: bool
) -> DataFrameWriter:
    """Return a writer that adds `SLOT` and `BUCKET` and uses the layout that `KeySet` expects."""
    rows = rows.withColumn(SLOT, _hash_slot(key))
    if may_be_large and estimate_input_bytes(rows) > BUCKET_OVER_BYTES:
        rows = rows.withColumn(BUCKET, expr(f"{SLOT} div {_SLOTS_PER_BUCKET}"))
        rows = rows.hint("rebalance", BUCKET)
    else:
        # Avoid a literal here, or Spark would re-sort by bucket and lose the slot ordering.
        rows = rows.withColumn(BUCKET, least(SLOT, lit(_ANY_BUCKET)))
    sorted_df = rows.sortWithinPartitions(BUCKET, SLOT)
    return sorted_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(BUCKET)


def should_use_data_skipping(table_df: DataFrame) -> bool:
    """Return whether the table is large enough for data skipping to be worth its overhead."""
    return estimate_input_bytes(table_df) > SKIP_OVER_BYTES


class KeySet:
    """The distinct non-null keys of a single-column DataFrame, materialized as `rows`."""

    def __init__(self, keys_df: DataFrame):
        [self._key] = keys_df.columns
        self._lookup = LookupTable(keys_df.dropna().distinct(), self._key)
        self.rows = self._lookup.rows

    def fetch(self, table_df: DataFrame) -> DataFrame:
        """Return the rows matching these keys from a table written by `build_keyed_writer`.

        A key set too large to broadcast is processed one slot range at a time. Each pass reads only
        its own range, so the table is still scanned at most once overall. Even larger key sets are
        joined to the rows prefiltered by `sift`, so only those rows are shuffled.
        """
        num_passes = math.ceil(self._lookup.size / KEY_BYTES_PER_PASS)
        if num_passes <= 1:
            if should_use_data_skipping(table_df):
                table_df = table_df.where(self._in_own_slots)
            return self._lookup.restrict(table_df)
        if num_passes > MAX_PASSES:
            return self._lookup.restrict(self.sift(table_df))
        step = math.ceil(SLOTS / num_passes)
        slot_ranges = ((first, first + step - 1) for first in range(0, SLOTS, step))
        return union_by_name(
            materialize(self._fetch_between(table_df, *bounds))
            for bounds in slot_ranges
        )

    def sift(self, table_df: DataFrame) -> DataFrame:
        """Prefilter to these keys in one scan without a shuffle. May return false positives."""
        return self._lookup.split(table_df)[0]

    def is_bulk_for(self, table_df: DataFrame) -> bool:
        """Return whether there are so many keys that full scans are cheaper than a key lookup."""
        return self._lookup.size >= _BULK_READ_FRACTION * estimate_input_bytes(table_df)

    def _fetch_between(self, table_df: DataFrame, first: int, last: int) -> DataFrame:
        buckets = range(first // _SLOTS_PER_BUCKET, last // _SLOTS_PER_BUCKET + 1)
        in_range = col(BUCKET).isin(_ANY_BUCKET, *buckets) & col(SLOT).between(
            first, last
        )
        keys_df = self.rows.where(_hash_slot(self._key).between(first, last))
        return LookupTable(keys_df, self._key).restrict(table_df.where(in_range))

    @cached_property
    def _in_own_slots(self) -> str:
        slot_rows = (
            self.rows.select(_hash_slot(self._key))
            .distinct()
            .take(MAX_LISTED_SLOTS + 1)
        )
        if not 0 < len(slot_rows) <= MAX_LISTED_SLOTS:
            return str(bool(slot_rows))
        slots = [slot for slot, in slot_rows]
        in_lists = {
            SLOT: slots,
            BUCKET: {_ANY_BUCKET, *(slot // _SLOTS_PER_BUCKET for slot in slots)},
        }
        return " AND ".join(
            f"{name} IN ({', '.join(map(str, in_lists[name]))})" for name in in_lists
        )
