"""Compare the generic operators with brute-force reference implementations."""

import itertools
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_sort, collect_list

from tallyloom.errors import TooManyColumnsError
from tallyloom.operators.aggregates import get_most_complete_rows
from tallyloom.operators.calendar import fill_calendar
from tallyloom.operators.components import connected_components
from tallyloom.operators.crosstab import crosstab, melt
from tallyloom.operators.near_match import find_near_matches
from tallyloom.operators.ordered import (
    NextValue,
    GroupSum,
    OrderedGroups,
    PreviousValue,
    RunningSum,
    interpolate,
    compute_lower_medians,
)
from tallyloom.operators.time_join import join_within_days
from tallyloom.session import session_settings
from tests.support import assert_same_rows, make_df, collect_sorted


@pytest.fixture(scope="module")
def series():
    """Ordered values for each group. Some segments of the "huge" group contain only nulls."""
    rng = random.Random(1)
    sizes = {"first": 3, "huge": 400, "lone": 1, "small": 30}
    groups = {
        g: [rng.choice([None, None, n]) for n in range(size)]
        for g, size in sizes.items()
    }
    groups["huge"][40:330] = [None] * 290
    return groups


def make_series_df(spark, series):
    rows = [
        (group, *entry)
        for group, values in series.items()
        for entry in enumerate(values)
    ]
    return make_df(spark, "name string, time int, value int", rows).repartition(5)


@pytest.mark.parametrize("hot", [None, set(), {"huge", "stale", None}])
def test_ordered_scans_match_sequential_reference(spark, series, hot, as_if_huge):
    groups = OrderedGroups.of(make_series_df(spark, series), ["name"], ["time"], hot)
    scanned = groups.scan(
        seq=RunningSum("1"),
        size=GroupSum("1"),
        before=PreviousValue("value"),
        after=NextValue("value"),
    )
    expected = []
    for name, values in series.items():
        for n, value in enumerate(values):
            prev_value = next((v for v in reversed(values[:n]) if v is not None), None)
            next_value = next((v for v in values[n + 1 :] if v is not None), None)
            expected.append(
                (name, n, value, n + 1, len(values), prev_value, next_value)
            )
    assert_same_rows(collect_sorted(scanned.rows()), expected)


def test_lower_medians_are_exact(spark, series, as_if_huge):
    non_null = {
        name: [v for v in values if v is not None] for name, values in series.items()
    }
    expected = [
        (name, statistics.median_low(v), len(v)) for name, v in non_null.items() if v
    ]
    medians = compute_lower_medians(
        make_series_df(spark, series).dropna(), "name", "value"
    )
    assert_same_rows(collect_sorted(medians), expected)


def test_interpolation_fills_only_interior_gaps(spark):
    df = make_series_df(spark, {"a": [None, 10, None, None, 40, None]})
    filled = interpolate(OrderedGroups.of(df, ["name"], ["time"]), "value").orderBy(
        "seq"
    )
    assert [row.value for row in filled.collect()] == [None, 10, 20, 30, 40, None]
    assert collect_sorted(filled.where("interpolated"), "seq") == [(3,), (4,)]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = list(range(300))
    random.Random(2).shuffle(chain)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = [*itertools.pairwise(chain), *star, *cycle, (3000, 3000), (None, 5)]
    components = connected_components(make_df(spark, "a int, b int", edges))
    actual = components.groupBy("component").agg(
        array_sort(collect_list("node")).alias("nodes")
    )
    expected = [range(300), range(1000, 1200), range(2000, 2003)]
    assert collect_sorted(actual, "nodes") == [(list(nodes),) for nodes in expected]


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_near_matches_equal_pairwise_comparison(spark):
    ids = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product("aAb😀", repeat=n)
    ]
    left, right = (
        make_df(spark, f"{name} string", zip([*ids, None])) for name in ("x", "y")
    )
    pairs = ((x, y, edit_distance(x.lower(), y.lower())) for x in ids for y in ids)
    expected = [pair for pair in pairs if pair[2] <= 1]
    assert_same_rows(collect_sorted(find_near_matches(left, "x", right, "y")), expected)


def test_join_within_days_bounds_are_inclusive(spark):
    offsets = itertools.product(range(0, 9), (0, 1))
    times = [
        datetime(1969, 12, 28) + timedelta(days, microseconds=micros)
        for days, micros in offsets
    ]
    events = list(itertools.product(["a", None], times))
    earlier, later = (
        make_df(spark, f"key string, {t} timestamp_ntz", events) for t in ("t1", "t2")
    )
    expected = [("a", s, e) for s in times for e in times if s <= e <= s + timedelta(3)]
    assert_same_rows(
        collect_sorted(join_within_days(earlier, later, "key", ("t1", "t2"), 3)),
        expected,
    )


def test_most_complete_row_is_selected_without_merging_fields(spark):
    rows = [
        ("k", None, "a"),
        ("k", "z", None),
        ("k", None, None),
        ("j", "", ""),
        (None, "a", "a"),
    ]
    result = get_most_complete_rows(
        make_df(spark, "key string, x string, y string", rows), "key"
    )
    assert collect_sorted(result) == [("j", "", "", 1), ("k", "z", None, 3)]


def test_fill_calendar_uses_the_same_date_range_for_every_series(spark):
    totals = [
        ("a", date(2023, 12, 1), 1),
        ("b", date(2024, 2, 1), 2),
        ("b", date(2024, 2, 1), 3),
    ]
    df = make_df(spark, "name string, month date, n long", totals)
    filled = collect_sorted(fill_calendar(df, "month", "month", by=["name"]))
    assert [n for _, _, n in filled] == [1, 0, 0, 0, 0, 5]


def test_crosstab_edge_case_labels_round_trip_through_parquet(spark, tmp_path):
    labels = ["", "Row", "a b", "a.b", "a`b", "blank", "row", "it's"]
    cells = [("r", label, Decimal(n)) for n, label in enumerate(labels)]
    long_df = make_df(spark, "row string, label string, amount decimal(18,2)", cells)
    crosstab(long_df, "row", "label", "amount").write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert_same_rows(collect_sorted(melt(wide_df, "row", "label", "amount")), cells)


def test_crosstab_raises_when_labels_exceed_pivot_max_values(spark):
    long_df = spark.range(3).selectExpr(
        "1 AS row", "string(id) AS label", "id AS amount"
    )
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        with pytest.raises(TooManyColumnsError):
            crosstab(long_df, "row", "label", "amount")
