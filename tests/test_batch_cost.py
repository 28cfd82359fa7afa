"""Every incremental job scans only a small fraction of stored data for a single-order batch."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyloom.plans.updates.feeds import read_feeds
from tallyloom.plans.updates.incremental import ReconciledStore
from tallyloom.sources.exports import read_exports
from tallyloom.storage import keys
from tallyloom.streaming.alerts import PaidAfterCancelStream
from tallyloom.streaming.job import Landing
from tallyloom.streaming.reconciliation import (
    MonthlyVolumeStream,
    ReconciledOrdersStream,
)
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    collect_sorted,
    count_rows_read,
    task_metrics,
    write_tables,
)

IDS = [f"id{number}" for number in range(20_000)]
DAY = datetime(2024, 1, 1)

HISTORY = {
    "raw_orders": [(key, key, "shipped", "2024-01-01") for key in IDS],
    "raw_order_items": [(key, 1, key) for key in IDS],
    "raw_payments": [(key, 1, "card", 1, "0") for key in IDS],
    "raw_customers": [(key,) for key in IDS],
    "raw_products": [(key,) for key in IDS],
}
CANCELLATIONS = [
    (n, key, key, "canceled", None, None, None, DAY, DAY) for n, key in enumerate(IDS)
]
PAYMENT = ("id7", 2, "card", 1, "5", DAY)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    feeds = {"order_updates": CANCELLATIONS[7:8], "late_payments": [PAYMENT]}
    return write_tables(tmp_path_factory.mktemp("history"), **HISTORY, **feeds)


@pytest.fixture(autouse=True)
def scaled_down(monkeypatch):
    monkeypatch.setattr(keys, "SKIP_OVER_BYTES", 0)
    monkeypatch.setitem(
        keys._SMALL_ROW_GROUP_OPTIONS, "parquet.page.row.count.limit", 100
    )


def test_reconciled_store_update_avoids_full_scan(spark, tables, tmp_path):
    store = ReconciledStore(spark, f"{tmp_path}/store")
    store.create(read_exports(spark, tables))
    with task_metrics(spark, tmp_path / "log") as metrics:
        store.apply(*read_feeds(spark, tables))
    assert count_rows_read(metrics) < len(IDS) / 5
    assert collect_sorted(store.read().where("total_paid = 5"), "order_status") == [
        ("canceled",)
    ]


@pytest.mark.parametrize(
    "job, history, feed, amount",
    [
        (ReconciledOrdersStream, HISTORY, "raw_payments", "total_paid"),
        (MonthlyVolumeStream, {}, "late_payments", "revenue"),
        (
            PaidAfterCancelStream,
            {"order_updates": CANCELLATIONS},
            "late_payments",
            "payment_value",
        ),
    ],
)
def test_stream_micro_batch_avoids_full_scan(
    spark, tables, tmp_path, job, history, feed, amount
):
    def write_landing_files(file_name, **feeds):
        for feed_name, rows in feeds.items():
            (tmp_path / feed_name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[feed_name], rows),
                tmp_path / feed_name / file_name,
            )

    static_args = () if job is PaidAfterCancelStream else (tables,)
    stream = job(spark, f"{tmp_path}/job", *static_args)
    landing = Landing(str(tmp_path))
    write_landing_files("earlier.parquet", **{feed: []} | history)
    stream.start(landing).awaitTermination()
    write_landing_files("later.parquet", **{feed: [PAYMENT]})
    with task_metrics(spark, tmp_path / "log") as metrics:
        stream.start(landing).awaitTermination()
    assert count_rows_read(metrics) < len(IDS) / 5
    assert collect_sorted(stream.result().selectExpr(f"sum({amount})")) == [(5,)]
