"""Shared infrastructure for streaming jobs: feed readers, checkpointing and restart recovery."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.errors import UnreadableSourceError
from tallyloom.session import session_settings
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.files import exists
from tallyloom.storage.scratch import materialize

# There is no watermark, so state is unbounded. RocksDB keeps it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Landing:
    """The location of incoming files and the settings for processing them.

    Attributes:
        folder: Root folder with one subfolder of Parquet files per feed.
        files_per_batch: Maximum number of files read from each feed per micro-batch.
        partitions: Number of shuffle and state store partitions. Defaults to the session's
            setting. Spark fixes this value in the checkpoint when the job first starts.
    """

    folder: str
    files_per_batch: int | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
        """Read the `feed` subfolder as a streaming DataFrame."""
        path = f"{self.folder}/{feed}"
        if not exists(spark, path):
            raise UnreadableSourceError(feed, f"{path} does not exist")
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def read_export(self, spark: SparkSession, spec: SourceSpec) -> DataFrame:
        """Stream a source's raw rows from the `raw_<source name>` subfolder."""
        return self.read(spark, f"raw_{spec.name}", spec.layout)


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under one folder.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._may_be_replaying = False

    def prepare(self) -> None:
        """Write the initial load as batch 0 before the stream begins. Called on every start."""

    @abstractmethod
    def stream(self, landing: Landing) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Ids start at 1, and the last batch may be replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of its last batch."""

    def start(self, landing: Landing, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` ("1 minute"), or `availableNow` if unset."""
        self.prepare()
        checkpoint_path = f"{self.folder}/checkpoint"
        self._may_be_replaying = exists(self.spark, checkpoint_path)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream(landing)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        settings = {
            k: self.spark.conf.get(k, default)
            for k, default in STATE_STORE_DEFAULTS.items()
        }
        if landing.partitions:
            settings["spark.sql.shuffle.partitions"] = str(landing.partitions)
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, landing: Landing) -> DataFrame:
        """Process all files added since the last run, stop the query, and return the result."""
        query = self.start(landing)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        if self._may_be_replaying:
            # Force evaluation: tables skip committed batches, but Spark must run one to save state.
            batch_df, self._may_be_replaying = materialize(batch_df), False
        self.store(batch_df, epoch_id + 1)
