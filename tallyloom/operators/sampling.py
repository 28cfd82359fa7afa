"""Bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64


def bounded_sample(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Deterministically sample at most `size` rows, selected and ordered by a hash of `hash_cols`.

    `df` is scanned twice. Counting it first lets each task filter out nearly all of its rows.
    """
    total = max(df.count(), 1)
    row_hash = xxhash64(*hash_cols)
    return (
        df.where(pmod(row_hash, total) < 2 * size + 32)
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )
