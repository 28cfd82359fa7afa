"""Each streaming job produces the same rows as its batch equivalent, even after a restart."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.errors import UnreadableSourceError
from tallyloom.sources.catalog import ORDER_ITEMS, PRODUCTS
from tallyloom.statements import build_statement
from tallyloom.storage.files import write_lines
from tallyloom.storage.tables import AppendTable
from tallyloom.streaming.alerts import PaidAfterCancelStream
from tallyloom.streaming.intake import CleaningStream, ExportIntakeStream
from tallyloom.streaming.job import Landing
from tallyloom.streaming.reconciliation import ReconciledOrdersStream
from tallyloom.streaming.updates import LatestOrdersStream, UpdateMonitorStream
from tests.messy_shop import generate_messy_rows
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted,
    stop_before_commit,
)

NEW_YEAR = datetime(2024, 1, 1)


def run_with_restart(make_job, base_dir, failing_table, **feeds):
    """Process three batches per feed, fail the second before commit, and return the final result."""
    for batch_index in range(3):
        for feed, batches in feeds.items():
            (base_dir / feed).mkdir(exist_ok=True)
            arrow_table = make_arrow_table(TABLE_SCHEMAS[feed], batches[batch_index])
            pq.write_table(arrow_table, base_dir / feed / f"{batch_index}.parquet")
        if batch_index == 1:
            with stop_before_commit(f"{failing_table}/batch_id=2"):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    make_job(f"{base_dir}/job").catch_up(Landing(str(base_dir)))
        else:
            result_df = make_job(f"{base_dir}/job").catch_up(Landing(str(base_dir)))
    return result_df


def split_into_three_batches(*feeds):
    tables = generate_messy_rows()
    return {feed: [tables[feed][start::3] for start in range(3)] for feed in feeds}


def update(update_id, order_id, status, day_offset, delay=timedelta(0)):
    changed_at = NEW_YEAR + timedelta(day_offset)
    return (
        update_id,
        order_id,
        "c",
        status,
        None,
        None,
        None,
        changed_at,
        changed_at + delay,
    )


def test_cleaning_stream_matches_batch(spark, messy_tables, tmp_path):
    result_df = run_with_restart(
        lambda job_dir: CleaningStream(spark, job_dir, ORDER_ITEMS),
        tmp_path,
        "order_items",
        **split_into_three_batches("raw_order_items"),
    )
    assert_matches_sql(result_df, messy_tables, build_statement("clean_items"))


def test_replaying_stored_batch_preserves_deduplication_state(spark, tmp_path):
    class FailAfterStoreStream(CleaningStream):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            AppendTable(spark, f"{self.folder}/afterwards").append(
                batch_id, spark.range(0)
            )

    result_df = run_with_restart(
        lambda job_dir: FailAfterStoreStream(spark, job_dir, PRODUCTS),
        tmp_path,
        "afterwards",
        raw_products=[["a"], ["a", "b", "b"], ["b", "c"]],
    )
    assert collect_sorted(result_df, "product_id") == [("a",), ("b",), ("c",)]


def test_distinguishes_batches_with_same_timestamp(spark, tmp_path):
    def make_job_with_same_batch_timestamp(job_dir):
        first_log, second_log = (
            Path(f"{job_dir}/checkpoint/offsets/{batch_id}") for batch_id in (0, 1)
        )
        if second_log.exists():
            timestamp_re = re.compile(r'"batchTimestampMs":\d+')
            patched_text = timestamp_re.sub(
                timestamp_re.search(first_log.read_text())[0], second_log.read_text()
            )
            write_lines(spark, str(second_log), patched_text.splitlines())
        return CleaningStream(spark, job_dir, PRODUCTS)

    batches = [["a"], ["a", "b"], ["b", "c"]]
    result_df = run_with_restart(
        make_job_with_same_batch_timestamp, tmp_path, "products", raw_products=batches
    )
    assert collect_sorted(result_df, "product_id") == [("a",), ("b",), ("c",)]


def test_export_ingestion_stream_matches_batch(spark, messy_tables, tmp_path):
    lines = generate_messy_rows()["export_lines"]
    batches = [[line for line in lines if len(line[0]) % 3 == n] for n in range(3)]
    batches[2] += batches[0] + batches[2]
    ledger_df = run_with_restart(
        lambda job_dir: ExportIntakeStream(spark, job_dir),
        tmp_path,
        "ledger",
        export_lines=batches,
    )
    expected_sql = f"SELECT * EXCLUDE missing_columns FROM ({build_statement('validate_export_headers')})"
    assert_matches_sql(
        ledger_df.select(ledger_df.columns[:4]), messy_tables, expected_sql
    )
    job = ExportIntakeStream(spark, f"{tmp_path}/job")
    assert_matches_sql(
        job.quarantine.read(), messy_tables, build_statement("quarantine_bad_rows")
    )
    loaded_count = sum(table.read().count() for table in job.loaded.values())
    assert loaded_count == sum(row.n_loaded for row in ledger_df.collect())


def test_reconciled_orders_stream_matches_batch(
    spark, messy_tables, tmp_path, as_if_huge
):
    result_df = run_with_restart(
        lambda job_dir: ReconciledOrdersStream(spark, job_dir, messy_tables),
        tmp_path,
        "reconciled/changes",
        **split_into_three_batches("raw_orders", "raw_order_items", "raw_payments"),
    )
    assert_matches_sql(result_df, messy_tables, build_statement("reconciled_orders"))


UPDATES = [
    [update(2, "a", "shipped", 1), update(3, "NA", "shipped", 1, timedelta(1))],
    [update(2, "a", "shipped", 1), *[update(4, " b", "lost", 0)] * 2],
    [update(9, "a", "invoiced", 0, timedelta(400, 0.5)), update(4, " b", "lost", 0)],
]


def test_latest_orders(spark, tmp_path):
    result_df = run_with_restart(
        lambda job_dir: LatestOrdersStream(spark, job_dir),
        tmp_path,
        "changes",
        order_updates=UPDATES,
    )
    latest_rows = collect_sorted(
        result_df, "order_id", "order_status", "update_id", "valid_status", "n_updates"
    )
    assert latest_rows == [("a", "shipped", 2, True, 2), ("b", "lost", 4, False, 1)]


def test_update_monitor(spark, tmp_path):
    result_df = run_with_restart(
        lambda job_dir: UpdateMonitorStream(spark, job_dir),
        tmp_path,
        "changes",
        order_updates=UPDATES,
    )
    metrics = [row[1:] for row in collect_sorted(result_df)]
    assert metrics == [(2, 1, 0, 1, 400 * 86_400), (2, 0, 1, 0, 86_400)]


def test_paid_after_cancel(spark, tmp_path):
    def make_payment(order_id, payment_number, time_offset, value="5"):
        return order_id, payment_number, "card", 1, value, NEW_YEAR + time_offset

    alert_window = timedelta(30)
    result_df = run_with_restart(
        lambda job_dir: PaidAfterCancelStream(spark, job_dir),
        tmp_path,
        "alerts",
        order_updates=[
            [update(1, "a", "canceled ", 0)],
            [update(2, "a", "shipped", 1)],
            [update(1, "a", "canceled ", 0), update(3, "b", "canceled", 0)],
        ],
        late_payments=[
            [
                make_payment("b", 1, timedelta(0)),
                make_payment("b", 2, -timedelta(0, 1)),
            ],
            [
                make_payment("a", 3, alert_window),
                make_payment("a", 4, alert_window + timedelta(0, 1)),
            ],
            [
                make_payment("a", 3, alert_window, "5.00"),
                make_payment("a", 5, alert_window, "0"),
            ],
        ],
    )
    assert collect_sorted(result_df, "order_id", "update_id", "payment_number") == [
        ("a", 1, 3),
        ("b", 3, 1),
    ]


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "raw_products").mkdir()
    original_conf = spark.conf.getAll
    job = CleaningStream(spark, f"{tmp_path}/job", PRODUCTS)
    query = job.start(Landing(str(tmp_path), partitions=2), every="100 milliseconds")
    try:
        for product_ids in ("ab", "bc"):
            products_df = make_df(spark, PRODUCTS.layout.toDDL(), product_ids).coalesce(
                1
            )
            products_df.write.mode("append").parquet(f"{tmp_path}/raw_products")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "product_id") == [("a",), ("b",), ("c",)]
    assert spark.conf.getAll == original_conf


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(UnreadableSourceError, match="order_updates"):
        LatestOrdersStream(spark, f"{tmp_path}/job").catch_up(Landing(str(tmp_path)))
