"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame

from tallyloom.functions.text import quoted
from tallyloom.operators.skew import get_salt_bucket_count
from tallyloom.session import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are salted across partitions, and each salt bucket is exploded in chunks.
    """
    columns = [quoted(name) for name in df.columns if name != count_col]
    num_buckets = (
        f"least({count_col} div {COPIES_PER_CHUNK} + 1, {get_salt_bucket_count(df)})"
    )
    chunk_end = f"least(_start + {COPIES_PER_CHUNK - 1}, _size)"
    return (
        df.where(f"{count_col} > 0")
        .selectExpr("*", f"explode(sequence(0, {num_buckets} - 1)) AS _share")
        .repartition(shuffle_partitions(df.sparkSession), "_share", *columns)
        .selectExpr(*columns, f"({count_col} + _share) div {num_buckets} AS _size")
        .selectExpr("*", f"explode(sequence(1, _size, {COPIES_PER_CHUNK})) AS _start")
        .selectExpr(*columns, f"explode(sequence(_start, {chunk_end})) AS _copy")
        .drop("_copy")
    )
