"""Clean and validate exports as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators.cleaning import repair_and_filter, typed
from tallyloom.operators.skew import LookupTable
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import EXPORT_LINES_SCHEMA, SOURCES
from tallyloom.sources.delivery import FILE_KEY_COLUMNS, QUARANTINE_REASONS, Delivery
from tallyloom.sources.spec import SourceSpec
from tallyloom.storage.scratch import materialize
from tallyloom.storage.tables import AppendTable
from tallyloom.streaming.job import Landing, StreamJob
from tallyloom.streaming.repeats import deduplicate_stream


class CleaningStream(StreamJob):
    """Appends a source's cleaned rows to a table, deduplicating across all batches."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, spec: SourceSpec):
        super().__init__(spark, folder)
        self._spec = spec
        self._cleaned = AppendTable(spark, f"{folder}/{spec.name}")

    def stream(self, landing: Landing) -> DataFrame:
        typed_df = typed(landing.read_export(self.spark, self._spec), self._spec)
        return repair_and_filter(deduplicate_stream(typed_df), self._spec)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cleaned.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._cleaned.read()


class ExportIntakeStream(StreamJob):
    """Validates CSV files from the `export_lines` feed. All lines of a file must arrive together.

    Valid records go to one table per source in `loaded`, and invalid records go to `quarantine`.
    The result is a ledger of record counts per file. Redelivered files are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.loaded = {
            spec: AppendTable(spark, f"{folder}/{spec.name}") for spec in SOURCES
        }
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self._ledger = AppendTable(spark, f"{folder}/ledger")

    def stream(self, landing: Landing) -> DataFrame:
        return landing.read(self.spark, "export_lines", EXPORT_LINES_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(self._without_resent_files(batch_df))
        dfs_by_table = {
            table: delivery.good_records(spec) for spec, table in self.loaded.items()
        }
        dfs_by_table[self.quarantine] = delivery.bad_records()
        writes = (
            partial(table.append, batch_id, df) for table, df in dfs_by_table.items()
        )
        run_concurrently(self.spark, writes)
        # Commit the ledger last, because files recorded in it are never reprocessed.
        self._ledger.append(
            batch_id, _ledger(delivery, self.quarantine.read_batches([batch_id]))
        )

    def _without_resent_files(self, lines: DataFrame) -> DataFrame:
        """Return deduplicated lines of new files, skipping the shuffle if each file has one header."""
        header_counts = materialize(
            lines.groupBy(*FILE_KEY_COLUMNS).agg(
                expr("count_if(line_no = 1) AS headers")
            )
        )
        if self._ledger.batch_ids():
            ingested_files = header_counts.join(
                self._ledger.read(), list(FILE_KEY_COLUMNS), "left_semi"
            )
            lines = LookupTable(ingested_files, FILE_KEY_COLUMNS).attach(
                lines, "left_anti"
            )
        return (
            lines
            if header_counts.where("headers != 1").isEmpty()
            else materialize(lines.distinct())
        )

    def result(self) -> DataFrame:
        return self._ledger.read()


def _ledger(delivery: Delivery, quarantined_df: DataFrame) -> DataFrame:
    count_columns = [f"n_{reason}" for reason in QUARANTINE_REASONS]
    quarantine_counts = quarantined_df.groupBy(*FILE_KEY_COLUMNS).agg(
        *(
            expr(f"count_if(reason = '{reason}') AS n_{reason}")
            for reason in QUARANTINE_REASONS
        )
    )
    return (
        delivery.files()
        .join(quarantine_counts, list(FILE_KEY_COLUMNS), "left")
        .fillna(0, count_columns)
        .selectExpr(
            "source_name",
            "file_name",
            "accepted",
            "n_records",
            f"n_records - {' - '.join(count_columns)} AS n_loaded",
            *count_columns,
        )
    )
