"""Write final output tables, overwriting any previous output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

logger = logging.getLogger(__name__)


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite all of `path` with `rows` as Parquet and return a DataFrame over the new files.

    With `partition_by`, rows are rebalanced first, so small partitions produce few files and a
    skewed partition is still written by many tasks.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    observation = Observation()
    writer = rows.observe(observation, expr("count(*) AS n")).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, compression=compression)
    logger.info("wrote %d rows to %s", observation.get["n"], path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
