"""Tests for table crash recovery, idempotent writes and the configured scratch location."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyloom.errors import StorageError
from tallyloom.session import session_settings
from tallyloom.storage import keys
from tallyloom.storage.files import temporary_folder, write_lines
from tallyloom.storage.keys import KeySet
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import materialize, get_shared_folder
from tallyloom.storage.tables import AppendTable, HistoryTable, KeyedTable
from tests.support import make_df, collect_sorted, count_rows_read, task_metrics


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_uncommitted_batch_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(1, make_key_value_df(spark, ("a", 1)))
    make_key_value_df(spark, ("half", 0)).write.parquet(f"{tmp_path}/batch_id=2")
    assert collect_sorted(table.read()) == [("a", 1)]
    table.append(2, make_key_value_df(spark, ("b", 2)))
    table.append(2, make_key_value_df(spark, ("again", 0)))
    assert collect_sorted(AppendTable(spark, str(tmp_path)).read()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_read_raises_without_committed_batches(spark, tmp_path):
    with pytest.raises(StorageError, match="no committed batch"):
        KeyedTable(spark, str(tmp_path), "key").read()


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), "key", snapshot_every)
    table.create(
        make_key_value_df(spark, (None, 0), ("a", 1), ("a", 1), ("b", 2), ("c", 3))
    )
    table.upsert(
        1,
        make_key_value_df(spark, ("a", 4)),
        cleared=make_key_value_df(spark, ("a",), ("b",), ("c",)),
    )
    table.upsert(2, make_key_value_df(spark, ("d", 5), ("d", 5)))
    table.upsert(5, make_key_value_df(spark, ("c", 6)))
    assert collect_sorted(table.read()) == [
        (None, 0),
        ("a", 4),
        ("c", 6),
        ("d", 5),
        ("d", 5),
    ]


def list_batch_ids(folder):
    return sorted(int(path.name.partition("=")[2]) for path in folder.iterdir())


def test_superseded_snapshots_are_deleted_unless_from_an_earlier_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "key").create(
        make_key_value_df(spark, ("a", 0), ("b", 0))
    )
    table = KeyedTable(spark, str(tmp_path), "key", snapshot_every=1)
    for batch_id in (1, 2, 3):
        table.upsert(batch_id, make_key_value_df(spark, ("a", batch_id)))
    assert collect_sorted(table.read()) == [("a", 3), ("b", 0)]
    assert list_batch_ids(tmp_path / "snapshots") == [0, 2, 3]
    assert list_batch_ids(tmp_path / "changes") == [3]


def test_history_table_compacts_batches_without_losing_or_duplicating_rows(
    spark, tmp_path
):
    for batch_ids in ([0, 1], [2, 3, 4, 5, 5]):
        table = HistoryTable(spark, str(tmp_path), "key", merge_every=2)
        for batch_id in batch_ids:
            table.append(
                batch_id,
                make_key_value_df(spark, *[("a", batch_id), ("b", 0)][: batch_id % 3]),
            )
    assert list_batch_ids(tmp_path / "merged") == [4] and list_batch_ids(
        tmp_path / "single"
    ) == [0, 1, 5]
    lookup_keys = KeySet(make_key_value_df(spark, "b").select("key"))
    assert collect_sorted(table.read(lookup_keys)) == [("b", 0, 2), ("b", 0, 5)]
    assert collect_sorted(table.read().where("key = 'a'")) == [
        ("a", n, n) for n in (1, 2, 4, 5)
    ]


def test_key_lookup_avoids_full_table_scan_and_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "BUCKET_OVER_BYTES", 0)
    monkeypatch.setattr(keys, "SKIP_OVER_BYTES", 0)
    monkeypatch.setattr(keys, "_SLOTS_PER_BUCKET", keys.SLOTS // 9 + 1)
    table = AppendTable(spark, f"{tmp_path}/table", "key")
    table.append(0, spark.range(200_000).selectExpr("id AS key", "-id AS value"))

    def measure_rows_read(num_keys):
        lookup_keys = KeySet(spark.range(num_keys).toDF("key"))
        with task_metrics(spark, tmp_path / f"log of {num_keys}") as tasks:
            assert collect_sorted(table.read(lookup_keys)) == [
                (n, -n) for n in range(num_keys)
            ]
        shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        assert shuffled <= num_keys
        return count_rows_read(tasks)

    assert measure_rows_read(1) <= 2000
    monkeypatch.setattr(keys, "KEY_BYTES_PER_PASS", 25_000)
    assert measure_rows_read(1000) < 220_000


def test_publish_removes_stale_partitions(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        publish(
            make_key_value_df(spark, ("old", 1), ("kept", 2)), str(tmp_path), ["key"]
        )
        published = publish(
            make_key_value_df(spark, ("kept", 3)), str(tmp_path), ["key"]
        )
    assert collect_sorted(published, "key", "value") == [("kept", 3)]


def test_materialize_writes_to_the_checkpoint_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_shared_folder_requires_a_checkpoint_directory_on_a_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with temporary_folder(spark, str(tmp_path)) as folder:
        write_lines(spark, f"{folder}/file", ["text"])
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
