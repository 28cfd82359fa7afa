"""Running totals and previous/next values within groups of any size.

A window function sends a whole group to one task. This module instead range-partitions and sorts
the rows, then splits them into consecutive, equal-sized *segments*. Windows run per segment, and a
small broadcast table supplies the values carried over from the group's other segments:

    sales = OrderedGroups.of(sales, ["product_id"], ["sold_at"])
    sales.scan(seq=RunningSum("1"), last_price=PreviousValue("price")).rows()
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyloom.functions.text import quoted
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.skew import HotKeys, is_hot_key, get_salt_bucket_count
from tallyloom.storage.scratch import materialize

Order = Sequence[Column | str]

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan(ABC):
    """A window calculation over the SQL expression `value` within an ordered group.

    The methods return SQL. Their `window` is a PARTITION BY and an ORDER BY on one column.
    """

    value: str

    @abstractmethod
    def summary(self) -> str:
        """Return the aggregate expression that summarizes one segment."""

    @abstractmethod
    def carry(self, summary: str, window: str) -> str:
        """Return a segment's carry-over expression, based on its group's segment summaries."""

    @abstractmethod
    def result(self, carry: str, window: str) -> str:
        """Return the per-row expression. `carry` is null if the group has only one segment."""


class RunningSum(Scan):
    """The cumulative sum of a non-null value, including the current row; "1" gives row numbers."""

    def summary(self) -> str:
        return f"sum({self.value})"

    def carry(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def result(self, carry: str, window: str) -> str:
        return f"coalesce({carry}, 0) + sum({self.value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"


class GroupSum(RunningSum):
    """The sum of a non-null value over the whole group."""

    def carry(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_ALL_ROWS_FRAME})"

    def result(self, carry: str, window: str) -> str:
        return f"coalesce({carry}, sum({self.value}) OVER ({window} {_ALL_ROWS_FRAME}))"


class PreviousValue(Scan):
    """The nearest non-null value before each row."""

    direction, outermost = "ASC", "max_by"

    def summary(self) -> str:
        return f"{self.outermost}({self.value}, _place) FILTER (WHERE {self.value} IS NOT NULL)"

    def carry(self, summary: str, window: str) -> str:
        return f"last({summary}, true) OVER ({window} {self.direction} {_PRECEDING_ROWS_FRAME})"

    def result(self, carry: str, window: str) -> str:
        return f"coalesce({self.carry(self.value, window)}, {carry})"


class NextValue(PreviousValue):
    """The nearest non-null value after each row."""

    direction, outermost = "DESC", "min_by"


@dataclass(frozen=True)
class _Segments:
    """Rows with a `_segment` id and `_place` sort position, and groups that may span segments."""

    rows: DataFrame
    group: tuple[str, ...]
    cut_groups: DataFrame | None

    @classmethod
    def of_whole_groups(
        cls, df: DataFrame, keys: tuple[str, ...], order: Order
    ) -> "_Segments":
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return cls(df.withColumns({"_segment": lit(0), "_place": position}), keys, None)

    @classmethod
    def of_equal_size(
        cls, df: DataFrame, keys: tuple[str, ...], order: Order
    ) -> "_Segments":
        observation = Observation()
        # The input partition id is the last range key, so even ties are spread across partitions.
        # Range boundaries are sampled, so materialize to give all later reads the same boundaries.
        sorted_df = materialize(
            df.withColumn("_place", spark_partition_id())
            .repartitionByRange(*keys, *order, "_place")
            .sortWithinPartitions(*keys, *order)
            .withColumn("_place", monotonically_increasing_id())
            .observe(observation, expr("count(*) AS n"))
        )
        segment_size = observation.get["n"] // get_salt_bucket_count(df) + 1
        segments = sorted_df.withColumn("_segment", expr(f"_place div {segment_size}"))
        # A split group is always the first in some segment, so there are only a few per task.
        # Positions are consecutive, but jump to a multiple of 2**33 at the start of each partition.
        boundary_rows = segments.where(
            f"_place % {segment_size} = 0 OR _place % {2**33} = 0"
        )
        return cls(segments, keys, materialize(boundary_rows.select(*keys)))

    def scan(self, scans: dict[str, Scan]) -> "_Segments":
        row_window = f"PARTITION BY {', '.join(self.group)}, _segment ORDER BY _place"
        results = [
            f"{s.result(f'_{name}', row_window)} AS {name}" for name, s in scans.items()
        ]
        scanned = self._with_carries(scans).selectExpr(
            *map(quoted, self.rows.columns), *results
        )
        return replace(self, rows=scanned)

    def _with_carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Add the segment's carry-over value for each scan as a `_<scan name>` column."""
        if self.cut_groups is None:
            return self.rows.withColumns({f"_{name}": lit(None) for name in scans})
        keys = list(self.group)
        segment_window = f"PARTITION BY {', '.join(keys)} ORDER BY _segment"
        summaries = [expr(f"{s.summary()} AS _{name}") for name, s in scans.items()]
        carries = [
            f"{s.carry(f'_{name}', segment_window)} AS _{name}"
            for name, s in scans.items()
        ]
        # At most two rows per segment (its first and last group), regardless of input size.
        carry_df = materialize(
            self.rows.join(broadcast(self.cut_groups), keys, "left_semi")
            .groupBy(*keys, "_segment")
            .agg(*summaries)
            .selectExpr(*keys, "_segment", *carries)
        )
        return self.rows.join(broadcast(carry_df), [*keys, "_segment"], "left")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows with a fixed order within each group. All scans over them share one shuffle."""

    _parts: Sequence[_Segments]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Order,
        hot_keys: HotKeys | None = None,
        num_partitions: int | None = None,
    ) -> "OrderedGroups":
        """Sort `df` and split it into segments.

        Args:
            group_by: Non-null grouping columns. If empty, all rows form one group.
            order_by: The sort order within each group.
            hot_keys: Hot keys of the first `group_by` column, if known. Only their groups are then
                split; every other group is a single segment that uses plain window functions.
            num_partitions: Partition count for the unsplit groups. Spark decides by default.
        """
        if not group_by:
            df = df.withColumn("_whole", lit(0))
            group_by = ["_whole"]
        sort_spec = tuple(group_by), order_by
        if hot_keys is None:
            return cls([_Segments.of_equal_size(df, *sort_spec)])
        is_hot = is_hot_key(group_by[0], hot_keys - {None})
        unskewed_df = df.where(~is_hot)
        if num_partitions:
            unskewed_df = unskewed_df.repartition(num_partitions, *group_by)
        parts = [_Segments.of_whole_groups(unskewed_df, *sort_spec)]
        if hot_keys - {None}:
            parts.append(_Segments.of_equal_size(df.where(is_hot), *sort_spec))
        return cls(parts)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan. Chained calls may reference columns added by earlier ones."""
        return OrderedGroups([part.scan(scans) for part in self._parts])

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows for subsequent scans, preserving their order."""
        return OrderedGroups(
            [replace(p, rows=p.rows.where(condition)) for p in self._parts]
        )

    def rows(self) -> DataFrame:
        """Return the rows with all scan results, dropping internal columns."""
        return union_by_name(
            p.rows.drop("_whole", "_segment", "_place") for p in self._parts
        )


def interpolate(groups: OrderedGroups, column: str) -> DataFrame:
    """Fill nulls by linear interpolation on row position within each group.

    `column` is cast to double; leading and trailing nulls are not filled. Adds `seq`, the 1-based
    row position, and `interpolated`, which is true where a null was filled.
    """
    point = f"CASE WHEN {column} IS NOT NULL THEN struct(seq AS x, double({column}) AS y) END"
    estimate = "_before.y + (_after.y - _before.y) * (seq - _before.x) / (_after.x - _before.x)"
    output_cols = {
        column: expr(f"coalesce(double({column}), {estimate})"),
        "interpolated": expr(
            f"{column} IS NULL AND _before IS NOT NULL AND _after IS NOT NULL"
        ),
    }
    return (
        groups.scan(seq=RunningSum("1"))
        .scan(_before=PreviousValue(point), _after=NextValue(point))
        .rows()
        .withColumns(output_cols)
        .drop("_before", "_after")
    )


def compute_lower_medians(
    df: DataFrame, key: str, column: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the exact lower `median` of `column` and the row count `n_values` for each key.

    Neither column may be null. Values are counted first, so only distinct values are sorted.
    """
    counts = df.groupBy(key, column).count()
    return (
        OrderedGroups.of(counts, [key], [column], hot_keys)
        .scan(reached=RunningSum("count"), n_values=GroupSum("count"))
        .rows()
        .where("(n_values + 1) div 2 BETWEEN reached - count + 1 AND reached")
        .selectExpr(key, f"{column} AS median", "n_values")
    )
