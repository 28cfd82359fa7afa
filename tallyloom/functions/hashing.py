"""Hash-based bucketing and splits that are deterministic across engines and partitionings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, conv, lit, md5, substring

BUCKETS = 1000


def key_bucket(key: Column) -> Column:
    """Hash a key to a bucket from 0 to 999: the first eight hex digits of its MD5, modulo 1000."""
    hash_prefix = substring(md5(key.cast("string")), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("long") % BUCKETS).cast("int")


def in_buckets(key: Column, buckets: range) -> Column:
    """Check whether the key's bucket is in `buckets`; return null for a null key."""
    return key_bucket(key).between(buckets.start, buckets.stop - 1)


def in_holdout(key: Column) -> Column:
    """Check whether the key is in the 3/16 holdout (MD5 starts with 0, 1 or 2); false if null."""
    return coalesce(md5(key.cast("string")) < "3", lit(False))
