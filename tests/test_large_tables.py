"""Job correctness and cost when tables are too large to broadcast."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyloom.operators import skew
from tallyloom.operators.components import connected_components
from tallyloom.plans.audit.changes import cleaning_audit
from tallyloom.plans.audit.rejections import rejected_rows
from tallyloom.plans.loading.loads import loaded_sources
from tallyloom.plans.repairs.master import customer_master
from tallyloom.plans.repairs.products import interpolate_values
from tallyloom.session import estimate_input_bytes
from tallyloom.sources.exports import read_exports
from tallyloom.statements import build_statement
from tallyloom.storage import keys
from tallyloom.storage.publish import publish
from tallyloom.storage.tables import AppendTable, KeyedTable
from tallyloom.streaming.job import Landing
from tallyloom.streaming.reconciliation import ReconciledOrdersStream
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    task_metrics,
    write_tables,
)

NOTE_BYTES = 4_000_000


@pytest.fixture(scope="module")
def long_notes(spark, tmp_path_factory):
    """Tables with a few duplicate and unpaid orders. Random notes dominate the data size."""
    order_ids = [f"o{n}" for n in range(1000)]
    rng = random.Random(0)
    notes = (rng.randbytes(NOTE_BYTES // len(order_ids) // 2).hex() for _ in order_ids)
    orders = [
        (key, key, "shipped", "2024-01-01", None, note)
        for key, note in zip(order_ids, notes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("notes"),
        raw_orders=orders + orders[5:15],
        raw_order_items=zip(order_ids),
        raw_payments=[(key, 1, "card", 1, "2") for key in order_ids[10:]],
    )


def bytes_shuffled(tasks):
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def test_connected_components_size_estimate_stays_small_after_many_iterations(spark):
    components = connected_components(spark.range(20).selectExpr("id", "id + 1"))
    assert estimate_input_bytes(components) < 100_000
    assert components.groupBy("component").count().first()["count"] == 21


def test_long_chain_of_accounts_becomes_one_master_record(spark, tmp_path, as_if_huge):
    accounts = [
        (f"c{n:04}", f"person {n // 2}", f"contact {(n + 1) // 2}") for n in range(1500)
    ]
    master = customer_master(spark, write_tables(tmp_path, raw_customers=accounts))
    assert collect_sorted(master, "master_id", "n_accounts") == [("c0000", 1500)]


@pytest.mark.parametrize("hot", [skew.NO_HOT_KEYS, frozenset({"c1", "o1"})])
def test_customer_master_does_not_broadcast_orders_or_accounts(spark, tmp_path, hot):
    ids = [f"o{n}" for n in range(6)]
    folder = write_tables(
        tmp_path,
        raw_customers=[("c0", "p0"), ("c1", "p0"), ("c2", "p2")],
        raw_orders=[
            (key, f"c{n % 3}", "shipped", "2024-01-01") for n, key in enumerate(ids)
        ],
        raw_order_items=zip(ids),
        raw_payments=[(key, 1, "card", 1, "2") for key in ids],
    )
    with (
        patch.object(skew.KeyProfile, "hot", return_value=hot),
        patch("tallyloom.plans.repairs.master.publish", wraps=publish) as mock_publish,
    ):
        master = customer_master(spark, folder)
    assert collect_sorted(master, "master_id", "n_orders", "revenue") == [
        ("c0", 4, 8),
        ("c2", 2, 4),
    ]
    plan = get_physical_plan(mock_publish.call_args.args[0])
    [broadcast_join] = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert "customer_city" in broadcast_join


def test_large_key_set_lookup_is_exact_without_materializing(
    spark, tmp_path, as_if_huge
):
    table = AppendTable(spark, str(tmp_path), "key")
    table.append(0, spark.range(5000).selectExpr("id AS key", "-id AS value"))
    lookup_keys = keys.KeySet(spark.range(500).toDF("key"))
    with (
        patch.object(skew, "SCREEN_WORDS", 16),
        patch.object(keys, "KEY_BYTES_PER_PASS", 5000),
        patch.object(keys, "materialize", wraps=keys.materialize) as mock_materialize,
    ):
        assert collect_sorted(table.read(lookup_keys)) == [(n, -n) for n in range(500)]
    assert not mock_materialize.called


def test_bulk_batches_update_orders_without_key_lookups(spark, tmp_path, as_if_huge):
    ids = [f"o{n}" for n in range(300)]
    files = {
        "raw_orders/a": [(key, "c", "shipped") for key in ids],
        "raw_order_items/a": zip(ids),
        "raw_payments/a": [(key, 1, "card", 1, "2") for key in ids[:200]],
        "raw_payments/b": [(key, 2, "card", 1, "3") for key in ids[100:]],
    }
    for name, rows in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[path.parent.name], rows), path)
    stream = ReconciledOrdersStream(
        spark, f"{tmp_path}/job", write_tables(tmp_path / "static")
    )
    with (
        patch.object(skew, "SCREEN_WORDS", 8),
        patch.object(keys.KeySet, "fetch", None),
    ):
        result = stream.catch_up(Landing(str(tmp_path), files_per_batch=1))
    expected_paid = [2] * 100 + [5] * 100 + [3] * 100
    assert collect_sorted(result, "order_id", "total_paid") == sorted(
        zip(ids, expected_paid)
    )


def test_audit_shuffles_only_candidate_duplicates(
    spark, long_notes, tmp_path, as_if_huge
):
    with task_metrics(spark, tmp_path / "log") as tasks:
        audit = cleaning_audit(spark, long_notes)
        assert_matches_sql(audit, long_notes, build_statement("cleaning_audit"))
    assert bytes_shuffled(tasks) < NOTE_BYTES / 4


def test_keyed_table_does_not_shuffle_unchanged_rows(
    spark, long_notes, tmp_path, as_if_huge
):
    orders = spark.read.parquet(f"{long_notes}/raw_orders.parquet").select(
        "order_id", "note"
    )
    updates = orders.where("order_id = 'o1'").selectExpr("order_id", "'new' AS note")
    table = KeyedTable(spark, f"{tmp_path}/table", "order_id", read_whole=True)
    with (
        task_metrics(spark, tmp_path / "log") as tasks,
        patch.object(keys, "BUCKET_OVER_BYTES", 0),
    ):
        table.create(orders)
        table.upsert(1, updates, cleared=orders.where("order_id = 'o7'"))
        actual = collect_sorted(table.read())
    assert actual == collect_sorted(
        orders.where("order_id NOT IN ('o1', 'o7')").union(updates)
    )
    assert bytes_shuffled(tasks) < NOTE_BYTES / 4


def test_only_rejection_candidates_are_shuffled(
    spark, long_notes, tmp_path, as_if_huge
):
    with task_metrics(spark, tmp_path / "log") as tasks:
        rejected = rejected_rows(spark, long_notes)
    assert_matches_sql(rejected, long_notes, build_statement("rejected_rows"))
    assert bytes_shuffled(tasks) < NOTE_BYTES / 4


def test_load_shuffles_only_candidate_duplicates(
    spark, long_notes, tmp_path, as_if_huge, caplog
):
    with (
        caplog.at_level("INFO", "tallyloom"),
        task_metrics(spark, tmp_path / "log") as tasks,
        loaded_sources(spark, read_exports(spark, long_notes)) as (orders, *_),
    ):
        assert_matches_sql(orders.rows, long_notes, build_statement("clean_orders"))
    assert "orders: dropped 10 repeated rows" in caplog.messages
    assert bytes_shuffled(tasks) < NOTE_BYTES / 4


def test_interpolation_parallelism_scales_with_item_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyloom.session.ROWS_PER_TASK", 250)
    items = [
        (f"o{n % 701}", n, f"p{n % 500}", str(n) if n % 7 else None)
        for n in range(5000)
    ]
    orders = [(f"o{n}", "c", "shipped", "2024-01-01") for n in range(701)]
    folder = write_tables(tmp_path / "in", raw_order_items=items, raw_orders=orders)
    with task_metrics(spark, tmp_path / "log") as tasks:
        result = interpolate_values(spark, folder)
        assert_matches_sql(result, folder, build_statement("interpolate_values"))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 500
    )
