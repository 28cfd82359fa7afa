"""Generate dirty test data from a table of any size.

Rows are selected by the hash bucket of their key, never at random, so the output is reproducible.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, get, lit, sequence, when

from tallyloom.functions.hashing import in_buckets, key_bucket


@dataclass(frozen=True)
class Corruption:
    """A rule that applies `change` to `column` in the rows whose key falls into `buckets`."""

    column: str
    buckets: range
    change: Callable[[Column], Column]


def with_duplicates(df: DataFrame, key: str, buckets: range) -> DataFrame:
    """Add an exact duplicate of each row whose key falls into `buckets`, in a single pass."""
    copy_count = when(in_buckets(col(key), buckets), 2).otherwise(1)
    return df.withColumn("_copy", explode(sequence(lit(1), copy_count))).drop("_copy")


def apply_corruptions(
    df: DataFrame, key: str, corruptions: Sequence[Corruption]
) -> DataFrame:
    """Apply the corruptions in order, preserving column types and skipping rows with a null key."""
    updates: dict[str, Column] = {}
    for corruption in corruptions:
        value = updates.get(corruption.column, col(corruption.column))
        is_selected = col("_bucket").between(
            corruption.buckets.start, corruption.buckets.stop - 1
        )
        corrupted = corruption.change(value).cast(df.schema[corruption.column].dataType)
        updates[corruption.column] = when(is_selected, corrupted).otherwise(value)
    return (
        df.withColumn("_bucket", key_bucket(col(key)))
        .withColumns(updates)
        .drop("_bucket")
    )


def generate_child_rows(
    parents: DataFrame, key: str, max_children: int, childless: range
) -> DataFrame:
    """Repeat each parent 1 to `max_children` times, adding `child_no` and `n_children`.

    Parents whose key is null or falls into the `childless` buckets produce no rows.
    """
    n_children = key_bucket(col(key)) % max_children + 1
    return (
        parents.where(~in_buckets(col(key), childless))
        .withColumn("n_children", n_children)
        .selectExpr(
            *parents.columns,
            "explode(sequence(1, n_children)) AS child_no",
            "n_children"
        )
    )


def choose_by_key(key: Column, choices: Sequence[object]) -> Column:
    """Return the element of `choices` indexed by the key's bucket modulo `len(choices)`."""
    return get(lit(list(choices)), key_bucket(key) % len(choices))


def build_dimension_from_keys(
    facts: DataFrame, key: str, attributes: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Build one row per non-null key in `facts`, selecting each attribute from its choices."""
    attribute_exprs = {
        name: choose_by_key(col(key), choices) for name, choices in attributes.items()
    }
    return facts.select(key).dropna().distinct().withColumns(attribute_exprs)
