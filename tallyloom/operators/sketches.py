"""Approximate aggregates using sketches, which take one pass and shuffle a few kilobytes per task.

Sketches are merged in two stages, so no single task has to read every other task's sketch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
)

from tallyloom.operators.skew import LookupTable
from tallyloom.storage.scratch import materialize

_MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"

# 2**14 registers give a standard error of 0.8%, and are exact for small counts.
_REGISTER_BITS = 14

# Below this limit, a double has enough precision to distinguish amounts to the cent.
_EXACT_DOUBLE_LIMIT = 10**13


def build_key_sketch(keys_df: DataFrame) -> DataFrame:
    """Summarize a one-column DataFrame's non-null values as `n_rows` and a HyperLogLog `sketch`."""
    # Hash the keys first because the sketch ignores empty strings.
    return (
        keys_df.toDF("key")
        .dropna()
        .selectExpr("xxhash64(string(key)) AS key", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"), hll_sketch_agg("key", _REGISTER_BITS).alias("sketch")
        )
        .selectExpr("coalesce(sum(n), 0) AS n_rows", "hll_union_agg(sketch) AS sketch")
    )


def find_frequent_values(values_df: DataFrame, min_share: float) -> DataFrame:
    """Find values estimated to make up at least `min_share` of a single column's non-null rows.

    Returns `key_value`, `estimated_rows` and the exact `total_rows`. The estimation error is less
    than a fifth of `min_share`, regardless of data distribution or order.
    """
    top_k = int(2 / min_share)
    max_items = int(20 / min_share)
    sketch = expr(f"approx_top_k_accumulate(value, {max_items})")
    return (
        values_df.toDF("value")
        .dropna()
        .selectExpr("string(value) AS value", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(lit(True))
        .agg(
            F.sum("n").alias("n"),
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(f"count >= {min_share} * n")
        .selectExpr("item AS key_value", "count AS estimated_rows", "n AS total_rows")
    )


def estimate_money_quantiles(
    df: DataFrame, key: str, amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `n_rows` and the named approximate quantiles of a decimal column per non-null key.

    Each quantile is a value that occurs in its group, within 0.01% of the exact rank.
    """
    df = df.select(key, amount_col).dropna()
    percentiles = percentile_approx(
        col(amount_col).cast("double"), list(quantiles.values()), 10_000
    )
    estimates = materialize(
        df.groupBy(key).agg(count("*").alias("n_rows"), percentiles.alias("q"))
    )
    if estimates.where(
        f"exists(q, value -> abs(value) >= {_EXACT_DOUBLE_LIMIT})"
    ).isEmpty():
        decimal_type = df.schema[amount_col].dataType.simpleString()
        casts = (
            f"CAST(q[{i}] AS {decimal_type}) AS {name}"
            for i, name in enumerate(quantiles)
        )
        return estimates.selectExpr(key, "n_rows", *casts)

    # The sketch's doubles lose precision on very large amounts; rescan for the original decimals.
    decimal_aggs = (
        expr(
            f"min({amount_col}) FILTER (WHERE double({amount_col}) = q[{i}]) AS {name}"
        )
        for i, name in enumerate(quantiles)
    )
    return (
        LookupTable(estimates, key)
        .attach(df, "inner")
        .groupBy(key, "n_rows")
        .agg(*decimal_aggs)
    )
