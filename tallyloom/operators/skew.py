"""Skew-aware joins for tables in which one key, such as a guest account, has many of the rows.

Hot keys are detected by sampling and only affect how rows are distributed across tasks. An
incorrect, incomplete or stale list of hot keys can slow a join down, but never changes its result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallyloom.functions.text import quoted, to_sql_literals
from tallyloom.operators.aggregates import union_by_name
from tallyloom.session import estimate_input_bytes, shuffle_partitions
from tallyloom.storage.scratch import Store, materialize

HotKeys = frozenset[str | None]

NO_HOT_KEYS: HotKeys = frozenset()
MAX_BROADCAST_BYTES = 64 * 2**20

# A key needs this many rows in the sample to count as hot.
MIN_SAMPLED_ROWS = 20

# Tables up to this size are not sampled, since none of their keys can overload a task.
SMALL_TABLE_BYTES = 4 * 2**20

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SALT_BUCKETS_PER_TASK = 8

# Size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
SCREEN_WORDS = 2**20

_BROADCAST_BYTES_PER_ROW = 64
_SLICE = "_slice"
_SPLIT = "_split"
_MATCHED = "_matched"
_WORD = "_screen_word"
_BITS = "_screen_bits"
_MAY_MATCH = "_may_match"


def find_hot_keys(*columns: tuple[DataFrame, str]) -> list[HotKeys]:
    """Return, per (table, column) pair, the values that would each fill half a shuffle partition.

    A column therefore has at most two hot keys per partition. A single query samples all tables,
    scanning each once. Values are returned as strings, and null is treated like any other value.
    """
    exprs_by_table: dict[DataFrame, list[str]] = {}
    for index, (table, name) in enumerate(columns):
        exprs_by_table.setdefault(table, []).append(f"{index}, string({quoted(name)})")
    samples = [
        table.sample(_sample_fraction(size), seed=0).selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (probe, value)"
        )
        for table, exprs in exprs_by_table.items()
        if (size := estimate_input_bytes(table)) > SMALL_TABLE_BYTES
    ]
    heavy_hitters = _collect_heavy_hitters(union_by_name(samples)) if samples else []
    return [
        frozenset(row.value for row in heavy_hitters if row.probe == index)
        for index in range(len(columns))
    ]


def is_small_table(table: DataFrame) -> bool:
    """Return whether shuffling the whole table is cheaper than running a job to avoid it."""
    return estimate_input_bytes(table) <= SMALL_TABLE_BYTES


def _sample_fraction(table_bytes: int) -> float:
    """Return the fraction that samples about 1 GiB, clamped to between 0.01% and 1%."""
    return min(max(2**30 / table_bytes, 0.0001), 0.01)


def _collect_heavy_hitters(sample: DataFrame) -> list[Row]:
    counts = sample.groupBy("probe", "value").count()
    totals = counts.groupBy("probe").agg(expr("sum(count) AS total"))
    max_hot_keys = 2 * shuffle_partitions(sample.sparkSession)
    return (
        counts.join(broadcast(totals), "probe")
        .where(f"count >= {MIN_SAMPLED_ROWS} AND count * {max_hot_keys} >= total")
        .collect()
    )


class KeyProfile:
    """Lazily detects and caches the hot keys of a table's columns."""

    def __init__(self, table: DataFrame):
        self._table = table
        self._found: dict[str, HotKeys] = {}

    def hot(self, column: str) -> HotKeys:
        """Return the hot keys of a column."""
        if column not in self._found:
            KeyProfile.look_ahead([(self, column)])
        return self._found[column]

    @staticmethod
    def look_ahead(columns: Sequence[tuple["KeyProfile", str]]) -> None:
        """Prefetch the hot keys of several columns in a single job."""
        hot_key_sets = find_hot_keys(
            *((profile._table, name) for profile, name in columns)
        )
        for (profile, name), hot_keys in zip(columns, hot_key_sets):
            profile._found[name] = hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys = NO_HOT_KEYS,
    slice_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, spreading the rows of each hot key across salt buckets.

    Only the other side's rows for those keys are replicated, once per bucket. Without hot keys this
    is a plain join, which can reuse the partitioning of its inputs. Columns of `left` come first.

    Args:
        on: The join keys. Hot keys are values of the first one.
        how: "inner", "left", "left_semi" or "left_anti".
        left_hot_keys: The hot keys of `left`.
        right_hot_keys: The hot keys of `right`. Only used by inner and left joins.
        slice_by: The columns of `left` to hash into the salt, by default all. Listing fewer lets
            Spark prune the others when the result does not use them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be balanced")
    right_hot_keys = (
        right_hot_keys - left_hot_keys - {None}
        if how in ("inner", "left")
        else NO_HOT_KEYS
    )
    if not left_hot_keys and not right_hot_keys:
        return _move_left_columns_first(left.join(right, keys, how), left)

    hot_on_left = is_hot_key(keys[0], left_hot_keys)
    hot_on_right = is_hot_key(keys[0], right_hot_keys)
    if not right_hot_keys:
        replicated_right = _replicate_hot_rows(
            right.withColumn(_SLICE, lit(0)), hot_on_left
        )
        joined = _add_salt(left, hot_on_left, slice_by).join(
            replicated_right, [*keys, _SLICE], how
        )
        return _move_left_columns_first(joined.drop(_SLICE), left)

    # A replicated left row has no match in an empty salt bucket, but must not count as unmatched.
    # Filtering those rows out requires knowing which hot keys actually occur on the right.
    split_keys = (
        right.where(hot_on_right).select(*keys, lit(True).alias(_SPLIT)).distinct()
    )
    flagged_left = LookupTable(split_keys, keys).attach(left)
    replicated_left = _replicate_hot_rows(
        _add_salt(flagged_left, hot_on_left, slice_by), col(_SPLIT)
    )
    replicated_right = _replicate_hot_rows(_add_salt(right, hot_on_right), hot_on_left)
    joined = replicated_left.join(
        replicated_right.withColumn(_MATCHED, lit(True)), [*keys, _SLICE], how
    )
    joined = joined.where(f"{_MATCHED} OR {_SPLIT} IS NULL")
    return _move_left_columns_first(joined.drop(_SLICE, _SPLIT, _MATCHED), left)


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a table with few rows per key, salting the hot keys found by sampling.

    `rows` is read twice, and should be stored or materialized.
    """
    [hot_keys] = find_hot_keys((rows, on if isinstance(on, str) else on[0]))
    return salted_join(rows, table, on, how, hot_keys)


def _move_left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    names = left.columns + [name for name in joined.columns if name not in left.columns]
    return joined if names == joined.columns else joined.selectExpr(*map(quoted, names))


def is_hot_key(key: str, hot_keys: HotKeys) -> Column:
    """Return a predicate for whether a row's key is hot. It may yield null instead of false."""
    literals = to_sql_literals(sorted(hot_keys - {None}))
    is_listed = expr(f"string({quoted(key)}) IN ({literals})" if literals else "false")
    return is_listed | isnull(key) if None in hot_keys else is_listed


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets to spread a hot key across."""
    return SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)


def _add_salt(
    rows: DataFrame, is_hot: Column, by: Sequence[str] | None = None
) -> DataFrame:
    """Salt each hot row by hashing its values and partition id. All other rows get salt 0.

    Including the partition id also spreads identical rows. Unlike `rand()`, the hash is
    deterministic across task retries, regardless of row order.
    """
    hashable_columns = [
        name for name, data_type in rows.dtypes if "map<" not in data_type
    ]
    salt_columns = [
        quoted(name) for name in hashable_columns if by is None or name in by
    ]
    salt = pmod(
        F.hash(spark_partition_id(), *salt_columns), get_salt_bucket_count(rows)
    )
    return rows.withColumn(_SLICE, when(is_hot, salt).otherwise(0))


def _replicate_hot_rows(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate each hot row from salt bucket 0 into every bucket."""
    max_salt = when(is_hot, get_salt_bucket_count(rows) - 1).otherwise(col(_SLICE))
    return rows.withColumn(_SLICE, explode(sequence(_SLICE, max_salt)))


class LookupTable:
    """A table with one row per key that chooses its join strategy based on its size.

    Its size is measured while it is materialized as `rows`. A small table is broadcast, so the
    other side is not shuffled. Otherwise, each join samples the other side for hot keys and salts
    them. That side is then read twice, and should be stored or materialized.
    """

    def __init__(
        self, table: DataFrame, on: str | Sequence[str], store: Store = materialize
    ):
        string_casts = ", ".join(
            f"CAST({quoted(name)} AS STRING)" for name in table.columns
        )
        row_bytes = (
            f"{_BROADCAST_BYTES_PER_ROW} + octet_length(concat_ws('', {string_casts}))"
        )
        observation = Observation()
        self.rows = store(
            table.observe(observation, expr(f"sum({row_bytes}) AS bytes"))
        )
        self.size = observation.get["bytes"] or 0
        self.is_small = self.size <= MAX_BROADCAST_BYTES
        self._keys = [on] if isinstance(on, str) else list(on)

    def attach(
        self, rows: DataFrame, how: str = "left", origin: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` to the table, keeping their columns first and in order.

        Args:
            origin: The upstream table of `rows`, to sample for hot keys instead of `rows`.
        """
        if self.is_small:
            return salted_join(rows, broadcast(self.rows), self._keys, how, NO_HOT_KEYS)
        [hot_keys] = find_hot_keys((rows if origin is None else origin, self._keys[0]))
        return salted_join(rows, self.rows.hint("merge"), self._keys, how, hot_keys)

    def attach_to_few(self, rows: DataFrame) -> DataFrame:
        """Left-join stored rows that mostly have no match, shuffling only the candidate matches."""
        if self.is_small:
            return self.attach(rows)
        candidates, unmatched = self.split(rows)
        return union_by_name([self.attach(candidates), unmatched])

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table, using a left semi join."""
        return self.attach(rows, "left_semi")

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, true if a row's key is in the table, without shuffling `rows`.

        A large table uses a Bloom filter, so false positives are possible. All rows with the same
        key get the same flag.
        """
        if self.is_small:
            key_flags = broadcast(
                self.rows.select(*self._keys, lit(True).alias(flag_column))
            )
            flagged = salted_join(rows, key_flags, self._keys, "left", NO_HOT_KEYS)
            return flagged.withColumn(flag_column, isnotnull(flag_column))
        word_index, bitmask = self._signature()
        flagged = rows.join(broadcast(self._screen), word_index == col(_WORD), "left")
        might_contain = col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return flagged.withColumn(flag_column, might_contain).drop(_WORD, _BITS)

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Split `rows` into the candidate matches flagged by `mark` and definite non-matches."""
        flagged = self.mark(rows, _MAY_MATCH)
        may_match = col(_MAY_MATCH)
        return [
            flagged.where(condition).drop(_MAY_MATCH)
            for condition in (may_match, ~may_match)
        ]

    def _signature(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and the mask of the two bits it sets there."""
        key = ", ".join(f"string({quoted(name)})" for name in self._keys)
        bitmask = " | ".join(
            f"shiftleft(1L, int(xxhash64({seed}, {key}) & 63))" for seed in (1, 2)
        )
        return expr(f"pmod(xxhash64(0, {key}), {SCREEN_WORDS})"), expr(bitmask)

    @cached_property
    def _screen(self) -> DataFrame:
        word_index, bitmask = self._signature()
        return materialize(
            self.rows.groupBy(word_index.alias(_WORD)).agg(bit_or(bitmask).alias(_BITS))
        )
