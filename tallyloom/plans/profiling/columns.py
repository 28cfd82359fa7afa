"""Column-level profiling of the raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from tallyloom.functions.text import (
    is_missing,
    null_if_missing,
    quoted,
    text_array,
    tidied,
    trimmed,
)
from tallyloom.operators.aggregates import union_by_name, majority_vote
from tallyloom.sources.exports import read_exports

_COLUMN_ID_FIELDS = ("source_name", "column_name")


def _unpivot_columns(
    raw_df: DataFrame, columns: Sequence[str], start_index: int
) -> DataFrame:
    """Unpivot to (`column_no`, `text`) rows. An index is cheaper to shuffle than a column name."""
    stack_args = (
        f"{i}, string({quoted(name)})" for i, name in enumerate(columns, start_index)
    )
    return raw_df.selectExpr(
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_no, text)"
    )


class _UnpivotedExports:
    """All five exports unpivoted into one DataFrame, with a column index-to-name mapping."""

    def __init__(self, spark: SparkSession, folder: str, text_only: bool):
        self.columns: list[tuple[str, str]] = []
        unpivoted_dfs = []
        for spec, raw_df in read_exports(spark, folder).items():
            names = [
                name
                for name, dtype in raw_df.dtypes
                if dtype == "string" or not text_only
            ]
            unpivoted_dfs.append(_unpivot_columns(raw_df, names, len(self.columns)))
            self.columns += [(spec.name, name) for name in names]
        self.rows = union_by_name(unpivoted_dfs)

    def named(
        self,
        df: DataFrame,
        index_col: str = "column_no",
        names: Sequence[str] = _COLUMN_ID_FIELDS,
    ) -> DataFrame:
        """Replace `index_col` with leading source and column name fields, aliased as `names`."""
        arrays = map(text_array, zip(*self.columns))
        name_cols = (
            get(array, index_col).alias(name) for array, name in zip(arrays, names)
        )
        return df.select(*name_cols, "*").drop(index_col)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing-value tokens used in each text column.

    `n_missing` counts values that match the token exactly and become null. `n_escaped` counts
    values that match only after trimming, which cleaning therefore treats as ordinary text.
    """
    unpivoted = _UnpivotedExports(spark, folder, text_only=True)
    token_expr = "CASE WHEN text IS NULL THEN '(null)' WHEN bare = '' THEN '(empty)' ELSE bare END"
    return unpivoted.named(
        unpivoted.rows.withColumn("bare", trimmed(col("text")))
        .where(is_missing(col("bare")))
        .groupBy("column_no", expr(token_expr).alias("token"))
        .agg(
            expr("count_if(text <=> bare) AS n_missing"),
            expr("count_if(text != bare) AS n_escaped"),
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column: missing, exact distinct and padded counts, lengths and mode."""
    unpivoted = _UnpivotedExports(spark, folder, text_only=False)
    value_counts = unpivoted.rows.groupBy(
        "column_no", null_if_missing(col("text")).alias("text")
    ).count()
    all_columns = spark.range(0, len(unpivoted.columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    return unpivoted.named(
        union_by_name([value_counts, all_columns])
        .withColumn("is_padded", col("text") != trimmed(col("text")))
        .groupBy("column_no")
        .agg(
            expr("coalesce(sum(count), 0) AS n_rows"),
            expr("coalesce(sum(count) FILTER (WHERE text IS NULL), 0) AS n_missing"),
            expr("count(text) AS n_distinct"),
            expr("coalesce(sum(count) FILTER (WHERE is_padded), 0) AS n_padded"),
            expr("min(length(text)) AS min_length"),
            expr("max(length(text)) AS max_length"),
            majority_vote("text", "count").alias("top_value"),
            expr(
                "coalesce(max(count) FILTER (WHERE text IS NOT NULL), 0) AS top_count"
            ),
        )
    )


def discover_join_keys(
    spark: SparkSession, folder: str, min_percent: int = 90
) -> DataFrame:
    """Find column pairs from different exports that share values, and flag likely join keys.

    Column names are ignored. `is_link` is true if the parent contains at least `min_percent` of
    the child's distinct values, and its distinct count is at least `min_percent` of its non-empty
    count. Values are trimmed before comparison, and each is shuffled once with a bitmask of the
    columns that contain it.
    """
    unpivoted = _UnpivotedExports(spark, folder, text_only=False)
    non_empty = unpivoted.rows.withColumn("text", tidied(col("text"))).where(
        "text != ''"
    )
    sides = ("child", "parent")
    max_index = len(unpivoted.columns) - 1
    bitmask_words = (
        f"bit_or(IF(column_no div 64 = {word_index}, shiftleft(1L, column_no % 64), 0))"
        for word_index in range(max_index // 64 + 1)
    )
    set_bits = (
        f"filter(sequence(0, {max_index}), n -> bit_get(bits[n div 64], n % 64) = 1)"
    )
    distinct_count_sql = "max(IF(child = parent, shared_values, 0)) OVER (PARTITION BY {0}) AS {0}_values"
    parent_counts = (
        non_empty.groupBy("column_no").count().toDF("parent", "parent_cells")
    )
    is_join_key = (
        f"100 * shared_values >= {min_percent} * child_values"
        f" AND 100 * parent_values >= {min_percent} * parent_cells"
    )
    pairs = (
        non_empty.groupBy("text")
        .agg(expr(f"array({', '.join(bitmask_words)}) AS bits"))
        .groupBy("bits")
        .count()
        .selectExpr("count", *(f"explode({set_bits}) AS {side}" for side in sides))
        .groupBy(*sides)
        .agg(expr("sum(count) AS shared_values"))
        .selectExpr(*sides, *map(distinct_count_sql.format, sides), "shared_values")
        .join(parent_counts, "parent")
        .withColumn("is_link", expr(is_join_key))
    )
    for side in reversed(sides):
        pairs = unpivoted.named(pairs, side, [f"{side}_source", f"{side}_column"])
    return pairs.where("child_source != parent_source")
