"""Skew-resistant deduplication across all batches of a stream.

Plain `dropDuplicates` would send every duplicate of a row to the same task, and a producer stuck
in a retry loop can fill much of a batch with one row.
"""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, spark_partition_id

from tallyloom.functions.text import quoted

_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    Uses partial aggregation to collapse duplicates before the shuffle. A row is new if and only if
    it has been seen in exactly one batch.
    """
    return (
        stream_df.withColumn("_batch", _current_batch_id())
        .groupBy(*map(quoted, stream_df.columns))
        .agg(expr("min(_batch) = max(_batch) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _current_batch_id() -> Column:
    """Return the current micro-batch id, which is unique per batch and stable across replays.

    Spark exposes the id to tasks but not to SQL, hence the UDF. No stream column is sent to Python.
    """

    @arrow_udf("long")
    def get_batch_id(placeholder: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        return pa.repeat(batch_id, len(placeholder))

    return get_batch_id(lit(True))


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, assuming that rows with the same id are duplicates.

    Only ids are kept in state, and the result can be aggregated downstream. Rows are first
    deduplicated per input partition, so each sends at most one row per id to the final stage.
    """
    return (
        stream_df.withColumn("_origin", spark_partition_id())
        .dropDuplicates([id_column, "_origin"])
        .drop("_origin")
        .dropDuplicates([id_column])
    )
