"""Key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnotnull, when

from tallyloom.errors import DuplicateKeyError
from tallyloom.functions.text import quoted
from tallyloom.operators.aggregates import sum_by_key


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicate non-null key.

    Returns `key_value`, `n_rows`, `n_versions` (the distinct row count) and `differing_columns` (a
    sorted, comma-separated list of conflicting columns). Null counts as a distinct value.
    """
    differing_cols = []
    for name in sorted(set(df.columns) - {key}):
        column = quoted(name)
        has_conflict = (
            f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
        )
        differing_cols.append(when(F.expr(has_conflict), name))
    return (
        df.where(isnotnull(key))
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_rows"))
        .groupBy(key)
        .agg(
            F.sum("_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .where("n_rows > 1")
        .selectExpr(
            f"string({key}) AS key_value", "n_rows", "n_versions", "differing_columns"
        )
    )


def require_unique(df: DataFrame, key: str, source: str) -> None:
    """Raise `DuplicateKeyError` if any non-null key has more than one row."""
    num_duplicate_keys = (
        df.select(key).dropna().groupBy(key).count().where("count > 1").count()
    )
    if num_duplicate_keys:
        raise DuplicateKeyError(source, key, num_duplicate_keys)


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row counting child rows by parent matches, orphan keys and unused parent keys."""
    metrics = {
        "child_rows": "children",
        "null_key_rows": f"IF({key} IS NULL, children, 0)",
        "orphan_rows": "IF(matches = 0, children, 0)",
        "single_match_rows": "IF(matches = 1, children, 0)",
        "multi_match_rows": "IF(matches > 1, children, 0)",
        "orphan_keys": "IF(matches = 0, 1, 0)",
        "unused_parent_keys": "IF(matches > 0 AND children = 0, 1, 0)",
    }
    return (
        sum_by_key(
            key,
            child_df.selectExpr(key, "1 AS children"),
            parent_df.selectExpr(key, "1 AS n"),
        )
        .selectExpr("*", f"IF({key} IS NULL, NULL, n) AS matches")
        .selectExpr(
            *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
        )
    )
