"""Per-key aggregations. Each aggregates partially before the shuffle, so it tolerates key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from tallyloom.functions.text import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, with each one's label in a new first column."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return union_by_name(labelled_dfs)


def sum_by_key(key: str | Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each non-key column across all inputs, returning one row per key, including null keys.

    This answers questions such as "which orders have items but no payment" in one shuffle and
    without a join. An input with no rows for a key contributes 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    union_df = union_by_name(dfs)
    measures = [quoted(name) for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures)
    )


def majority_vote(label_col: str, votes_col: str) -> Column:
    """Aggregate distinct labels to the non-null one with most votes; ties go to the smallest."""
    sort_key = f"named_struct('against', -{votes_col}, 'label', {label_col})"
    return expr(f"min(CASE WHEN {label_col} IS NOT NULL THEN {sort_key} END).label")


def get_most_complete_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the most complete row per non-null key, with the key's row count as `n_candidates`.

    Selects the row with the fewest nulls. Ties are broken by each column ascending, nulls last.
    """
    value_cols = [quoted(name) for name in df.columns if name != key]
    null_count = " + ".join(["0", *(f"int({name} IS NULL)" for name in value_cols)])
    sort_keys = (
        f"{name} IS NULL AS _is_null_{i}, {name}" for i, name in enumerate(value_cols)
    )
    best_expr = (
        f"min(struct({', '.join([f'{null_count} AS _nulls', *sort_keys])})) AS _best"
    )
    output_cols = (
        quoted(name) if name == key else f"_best.{quoted(name)}" for name in df.columns
    )
    return (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(expr(best_expr), expr("count(*) AS n_candidates"))
        .selectExpr(*output_cols, "n_candidates")
    )


def get_latest_rows(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the highest-version row per non-null key, with the key's row count as `n_rows`.

    Also works on a stream in update mode, where it keeps one row of state per key.
    """
    value_cols = [
        name for name in df.columns if name != key and name not in version_cols
    ]
    latest_expr = f"max(struct({', '.join(map(quoted, [*version_cols, *value_cols]))})) AS _latest"
    output_cols = (
        quoted(name) if name == key else f"_latest.{quoted(name)}"
        for name in df.columns
    )
    return (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(expr(latest_expr), expr("count(*) AS n_rows"))
        .selectExpr(*output_cols, "n_rows")
    )
