"""Cleaned exports with hot key profiles, used to choose the cheapest skew-safe join strategy."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tallyloom.operators.cleaning import (
    clean,
    clean_clustered,
    clean_keeping_duplicates,
    clean_join_key,
    clean_values,
    pack_rows_with_key,
    unpack_rows,
)
from tallyloom.operators.skew import HotKeys, KeyProfile, LookupTable, salted_join
from tallyloom.session import estimate_input_bytes
from tallyloom.sources.spec import ColumnRule, SourceSpec

# Up to this size, shuffling the whole table is cheaper than running extra jobs to prefilter it.
NARROW_OVER_BYTES = 32 * 2**20

_JOIN_KEY = "_join_key"


@dataclass(frozen=True)
class Source:
    """A cleaned export and its key profile.

    Attributes:
        spec: The spec that defines how the export is cleaned.
        rows: The cleaned rows.
        profile: Identifies hot keys, the values of a column too frequent for a single task.
        raw: The raw export, retained until `rows` is transformed further. Some results are cheaper
            to compute from it.
    """

    spec: SourceSpec
    rows: DataFrame
    profile: KeyProfile
    raw: DataFrame | None = None

    @classmethod
    def of_export(
        cls, raw_df: DataFrame, spec: SourceSpec, profile: KeyProfile
    ) -> "Source":
        """Clean a raw export using the cheapest strategy that its key skew allows."""
        clean_fn = clean if profile.hot(spec.key) else clean_clustered
        return cls(spec, clean_fn(raw_df, spec), profile, raw_df)

    def hot(self, column: str) -> HotKeys:
        """Return the hot keys of one of the export's columns."""
        return self.profile.hot(column)

    def with_rows(self, df: DataFrame) -> "Source":
        """Return a copy with `rows` replaced by a transformed DataFrame and `raw` cleared."""
        return replace(self, rows=df, raw=None)

    def select(self, *columns: Column | str) -> "Source":
        """Return a copy with only the selected columns."""
        return self.with_rows(self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Source":
        """Return a copy filtered by `condition`."""
        return self.with_rows(self.rows.where(condition))

    def with_repeats(self) -> "Source":
        """Return the source without deduplication where possible, to avoid shuffling full rows."""
        return (
            self
            if self.raw is None
            else self.with_rows(clean_keeping_duplicates(self.raw, self.spec))
        )

    def distinct_keys(self, column: str | None = None) -> DataFrame:
        """Return the distinct non-null values of `column`, which defaults to the source's key."""
        return (
            self.with_repeats().rows.select(column or self.spec.key).dropna().distinct()
        )

    def by_key(self) -> DataFrame:
        """Return rows partitioned by key so aggregations share one shuffle, unless a key is hot."""
        if self.raw is not None or self.hot(self.spec.key):
            return self.rows
        return self.rows.repartition(self.spec.key)

    def spread_over(self, num_partitions: int | None) -> "Source":
        """Return the source in `num_partitions` for cleaning and key joins, unless a key is hot."""
        if self.raw is None or self.hot(self.spec.key):
            return self
        return replace(self, rows=clean_clustered(self.raw, self.spec, num_partitions))

    def narrowed_to(self, keys_df: DataFrame) -> "Source":
        """Prefilter the source ahead of a join to the distinct keys in `keys_df`.

        If the keys are small enough to broadcast, unmatched rows are dropped before any shuffle.
        The filter may be skipped, so the result can still contain unmatched rows.
        """
        if estimate_input_bytes(self.rows) <= NARROW_OVER_BYTES:
            return self
        lookup = LookupTable(keys_df, self.spec.key)
        if not lookup.is_small:
            return self
        if self.raw is None:
            return self.with_rows(lookup.restrict(self.rows))
        return Source.of_export(
            filter_raw_by_keys(lookup, self.raw, self.spec), self.spec, self.profile
        )

    def join(self, other_df: DataFrame, on: str, how: str = "left") -> DataFrame:
        """Join to a DataFrame that has few rows per key, salting the hot keys."""
        return salted_join(
            self.rows, other_df, on, how, self.hot(on), slice_by=self.spec.required
        )

    def join_by_key(
        self, other_df: DataFrame, on: str, columns: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Left join to a DataFrame of distinct rows and partition the result as in `by_key`.

        Where possible, the join runs before deduplication, which then reuses the post-join
        shuffle instead of needing its own.

        Args:
            columns: SQL expressions for the output columns, which must include the source's key.
        """
        if self.raw is None or self.hot(self.spec.key) or self.spec.extra_steps:
            return self.with_rows(self.join(other_df, on).selectExpr(*columns)).by_key()
        left_df = self.raw.withColumn(
            _JOIN_KEY, clean_join_key(self.raw, self.spec, on)
        )
        right_df = other_df.withColumnRenamed(on, _JOIN_KEY)
        joined_df = salted_join(left_df, right_df, _JOIN_KEY, "left", self.hot(on))
        spec = self.spec.with_rules(**dict.fromkeys(right_df.columns, ColumnRule()))
        return clean_clustered(joined_df.drop(_JOIN_KEY), spec).selectExpr(*columns)

    def attach(self, parent: "Source", keep: Iterable[str] = ()) -> DataFrame:
        """Left join all columns of `parent` on the parent's key.

        Conflicting column names get the suffix `_x` on the left and `_y` on the right, unless that
        side requires the column. Columns in `keep` are treated as required on the left.
        """
        join_key = parent.spec.key
        left_df = self.yielding_to(parent.rows.columns, "_x", keep).rows
        right_df = parent.yielding_to(self.rows.columns, "_y").rows
        hot_keys = self.hot(join_key), parent.hot(join_key)
        return salted_join(
            left_df, right_df, join_key, "left", *hot_keys, slice_by=self.spec.required
        )

    def yielding_to(
        self, names: Iterable[str], suffix: str, keep: Iterable[str] = ()
    ) -> "Source":
        """Append `suffix` to optional columns that conflict with `names`, ignoring case."""
        reserved_names = {name.lower() for name in names}
        optional_names = set(self.rows.columns) - {*self.spec.required, *keep}
        renames = {
            name: name + suffix
            for name in optional_names
            if name.lower() in reserved_names
        }
        return (
            self.with_rows(self.rows.withColumnsRenamed(renames)) if renames else self
        )


def filter_raw_by_keys(
    keys: LookupTable, raw_df: DataFrame, spec: SourceSpec
) -> DataFrame:
    """Return the unmodified rows of an export whose cleaned key is in `keys`."""
    return unpack_rows(keys.restrict(pack_rows_with_key(raw_df, spec)), spec)


def _profile_keys(
    tables: Mapping[SourceSpec, DataFrame],
) -> dict[SourceSpec, KeyProfile]:
    """Build key profiles for tables of cleaned values, sampling their join keys up front."""
    join_keys = {spec.key for spec in tables}
    profiles = {spec: KeyProfile(df) for spec, df in tables.items()}
    KeyProfile.look_ahead(
        [
            (profiles[spec], name)
            for spec in tables
            for name in spec.required
            if name in join_keys
        ]
    )
    return profiles


def prepare_sources(exports: Mapping[SourceSpec, DataFrame]) -> list[Source]:
    """Profile the join keys of raw exports and clean the exports for joining."""
    cleaned_values = {
        spec: clean_values(raw_df, spec) for spec, raw_df in exports.items()
    }
    profiles = _profile_keys(cleaned_values)
    return [
        Source.of_export(raw_df, spec, profiles[spec])
        for spec, raw_df in exports.items()
    ]


def sources_from_cleaned(cleaned: Mapping[SourceSpec, DataFrame]) -> list[Source]:
    """Build sources from stored tables that have already been cleaned."""
    return [
        Source(spec, cleaned[spec], profile)
        for spec, profile in _profile_keys(cleaned).items()
    ]
