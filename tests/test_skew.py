"""Balanced joins give the rows of plain joins, and really do spread a hot key."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyloom.operators import skew
from tallyloom.operators.ordered import OrderedGroups, RunningSum
from tallyloom.operators.repeat import repeat_rows
from tallyloom.operators.skew import (
    NO_HOT_KEYS,
    LookupTable,
    salted_join,
    find_hot_keys,
)
from tallyloom.session import session_settings
from tallyloom.sources.catalog import ORDER_ITEMS
from tallyloom.sources.source import prepare_sources
from tallyloom.storage.scratch import materialize
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    count_rows_read,
    task_metrics,
)

LEFT = [
    (key, n) for n, key in enumerate(["a"] * 9 + ["b", "b", "c", "lone", None, None])
]
RIGHT = [
    (key, n) for n, key in enumerate(["a", "a"] + ["b"] * 7 + ["c", "unused", None])
]


def largest_partition_share(rows):
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def mostly_one_key(spark):
    """Like a huge table, it has many more input partitions than the cluster has cores."""
    return spark.range(0, 4000, 1, 200).selectExpr("IF(id % 10 < 8, 0, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "left_hot, right_hot",
    [
        ({"a", None}, set()),
        ({"a"}, {"a", "b", None}),
        ({"stale"}, {"lone", "c", "unused"}),
    ],
)
def test_any_list_of_hot_keys_gives_the_plain_result(spark, how, left_hot, right_hot):
    left = make_df(spark, "key string, x int", LEFT).repartition(3)
    right = make_df(spark, "key string, y int", RIGHT).repartition(3)
    balanced = salted_join(
        left, right, "key", how, frozenset(left_hot), frozenset(right_hot)
    )
    assert collect_sorted(balanced) == collect_sorted(left.join(right, "key", how))


def test_full_join_is_refused(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full", NO_HOT_KEYS)


def test_sample_finds_hot_keys_in_each_column_and_no_others(spark):
    rows = spark.range(1_000_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    assert find_hot_keys((rows, "key"), (rows, "id")) == [{"7", None}, set()]


def test_many_hot_keys_of_one_column_do_not_crowd_out_anothers(spark, as_if_huge):
    best_sellers = spark.range(0, 120_000, 1, 2).selectExpr("id % 1200 AS product")
    orders = spark.range(0, 90, 1, 1).selectExpr("IF(id < 30, -1, id) AS customer")
    with patch.multiple(skew, MIN_SAMPLED_ROWS=20, shuffle_partitions=lambda _: 20_000):
        products, customers = find_hot_keys(
            (best_sellers, "product"), (orders, "customer")
        )
    assert len(products) == 1200 and customers == {"-1"}


def test_all_columns_of_a_table_are_sampled_in_one_scan(spark, tmp_path, as_if_huge):
    rows = spark.range(5000).selectExpr("id % 2 AS a", "id % 3 AS b")
    with task_metrics(spark, tmp_path / "log") as tasks:
        assert list(map(len, find_hot_keys((rows, "a"), (rows, "b")))) == [2, 3]
    assert count_rows_read(tasks) == 5000


def test_small_lookup_is_broadcast(spark, mostly_one_key):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = LookupTable(spark.range(10).toDF("key"), "key").attach(mostly_one_key)
        assert "BroadcastHashJoin" in get_physical_plan(joined)


def test_lookup_with_few_but_long_rows_is_not_broadcast(
    spark, mostly_one_key, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    table = spark.range(3).selectExpr("id AS key", "repeat('x', 5000) AS note")
    assert "Broadcast" not in get_physical_plan(
        LookupTable(table, "key").attach(mostly_one_key)
    )


@pytest.mark.parametrize(
    "limit, is_small", [(200 * 1064 - 1, False), (200 * 1064, True)]
)
def test_lookup_measures_each_row_of_each_partition_once(
    spark, monkeypatch, limit, is_small
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    table = spark.range(0, 200, 1, 100).selectExpr("lpad(id, 1000, '0') AS key")
    assert LookupTable(table, "key").is_small == is_small


def test_large_lookup_spreads_identical_rows_over_all_tasks(
    spark, mostly_one_key, as_if_huge
):
    table = spark.range(4000).selectExpr("id AS key", "-id AS value")
    assert largest_partition_share(mostly_one_key.join(table, "key")) > 0.8
    assert (
        largest_partition_share(
            LookupTable(table, "key").attach(mostly_one_key, "inner")
        )
        < 0.3
    )


def test_source_with_a_bulk_order_is_not_clustered_by_it(spark, as_if_huge):
    raw = spark.range(0, 4000, 1, 8).selectExpr(
        "IF(id % 10 < 8, 'bulk', string(id)) AS order_id",
        "'best seller' AS product_id",
        "string(id) AS price",
        "'1' AS freight_value",
    )
    [items] = prepare_sources({ORDER_ITEMS: raw})
    labels = make_df(spark, "product_id string, label string", [("best seller", "x")])
    assert largest_partition_share(materialize(items.by_key())) < 0.35
    assert (
        largest_partition_share(materialize(items.join_by_key(labels, "product_id")))
        < 0.35
    )


def test_ordered_scan_cuts_a_huge_group_of_ties(spark, mostly_one_key, as_if_huge):
    rows = mostly_one_key.withColumn("time", lit(1))
    numbered = (
        OrderedGroups.of(rows, ["key"], ["time"]).scan(seq=RunningSum("1")).rows()
    )
    assert largest_partition_share(materialize(numbered)) < 0.4
    assert collect_sorted(numbered.where("key = 0"), "seq") == [
        (n,) for n in range(1, 3201)
    ]


def test_huge_count_is_expanded_by_many_tasks(spark):
    counted = make_df(
        spark, "key string, n long", [("a", 400_001), ("b", 2), ("c", 0), ("d", None)]
    )
    copies = repeat_rows(counted, "n")
    assert collect_sorted(copies.groupBy("key").count()) == [("a", 400_001), ("b", 2)]
    assert largest_partition_share(copies) < 0.5
