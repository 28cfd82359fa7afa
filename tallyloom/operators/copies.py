"""Find duplicates in a large table by shuffling row hashes instead of full rows.

A row with a unique hash has no duplicates. All other rows are compared by value, so hash collisions
never merge distinct rows. The input is scanned several times and should be persisted first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallyloom.functions.text import quoted
from tallyloom.operators.skew import LookupTable, is_small_table

MAYBE_DUPLICATE_COL = "_may_repeat"

_ROW_HASH_COL = "_row_hash"


def flag_possible_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `MAYBE_DUPLICATE_COL`, which is false only if the row is unique on `columns`."""
    if is_small_table(df):
        return df.withColumn(MAYBE_DUPLICATE_COL, lit(True))
    hash_cols = [
        quoted(col)
        for col, dtype in df.dtypes
        if col in columns and "map<" not in dtype
    ]
    hashed = df.withColumn(_ROW_HASH_COL, xxhash64(*hash_cols))
    dup_hashes = (
        hashed.groupBy(_ROW_HASH_COL).count().where("count > 1").select(_ROW_HASH_COL)
    )
    return (
        LookupTable(dup_hashes, _ROW_HASH_COL)
        .mark(hashed, MAYBE_DUPLICATE_COL)
        .drop(_ROW_HASH_COL)
    )


def merge_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows on `columns`, summing all other columns."""
    flagged = flag_possible_duplicates(df, columns)
    sums = [
        F.sum(quoted(name)).alias(name) for name in df.columns if name not in columns
    ]
    merged = (
        flagged.where(MAYBE_DUPLICATE_COL).groupBy(*map(quoted, columns)).agg(*sums)
    )
    return merged.unionByName(
        flagged.where(f"NOT {MAYBE_DUPLICATE_COL}").drop(MAYBE_DUPLICATE_COL)
    )
