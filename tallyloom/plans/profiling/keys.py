"""Exact key uniqueness and referential integrity checks on the cleaned exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.aggregates import union_with_labels
from tallyloom.operators.keys import (
    check_referential_integrity,
    repeated_keys,
    require_unique,
)
from tallyloom.sources.catalog import (
    CUSTOMERS,
    RELATIONSHIPS,
    ORDERS,
    PRODUCTS,
    SOURCES,
)
from tallyloom.sources.exports import load_sources
from tallyloom.sources.source import Source


def _find_key_conflicts(source: Source) -> DataFrame:
    """Find key conflicts, limiting the costly all-column comparison to the few duplicate keys."""
    key = source.spec.key
    duplicates = source.rows.groupBy(key).count().where("count > 1")
    return repeated_keys(source.join(duplicates.select(key), key, "left_semi"), key)


def duplicate_keys(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report duplicate keys and conflicting columns in cleaned orders, customers and products.

    Duplicate keys inflate row counts and revenue in the reconciled table. If `strict` is set,
    raise `DuplicateKeyError` for the first source that has any.
    """
    sources = load_sources(spark, folder, ORDERS, CUSTOMERS, PRODUCTS)
    if strict:
        for source in sources:
            require_unique(source.rows, source.spec.key, source.spec.name)
    conflicts = {source.spec.name: _find_key_conflicts(source) for source in sources}
    return union_with_labels("source_name", conflicts)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, orphan, ambiguous and unused parent keys per relationship, after cleaning."""
    dfs = {source.spec: source.rows for source in load_sources(spark, folder, *SOURCES)}
    results = {
        name: check_referential_integrity(dfs[child], dfs[parent], parent.key)
        for name, (child, parent) in RELATIONSHIPS.items()
    }
    return union_with_labels("link", results)
