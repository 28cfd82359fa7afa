"""Compare every query that has an exact result with its reference SQL statement."""

from pathlib import Path

import pytest

from tallyloom.cli import find_queries
from tallyloom.statements import PACKAGE_FOLDER, build_statement
from tests.messy_shop import generate_messy_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    planned_as_if_huge,
    collect_sorted,
    run_queries_concurrently,
    run_sql,
    write_multi_file_tables,
)

SQL_STATEMENT_NAMES = {path.stem for path in PACKAGE_FOLDER.rglob("*.sql")}
QUERIES = {
    name: query for name, query in find_queries().items() if name in SQL_STATEMENT_NAMES
}
SIZE_INDEPENDENT_PACKAGES = ("tallyloom.plans.loading", "tallyloom.plans.synthetic")
SIZE_DEPENDENT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.startswith(SIZE_INDEPENDENT_PACKAGES)
]
COLUMN_TYPES_SNAPSHOT = Path(__file__).with_name("column_types.txt").read_text()
COLUMN_TYPES = dict(line.split(": ") for line in COLUMN_TYPES_SNAPSHOT.splitlines())


def format_column_types(df):
    return ", ".join(map(" ".join, df.dtypes))


def check_query(spark, name, folder, needs_rows=False):
    result = QUERIES[name](spark, folder)
    expected_columns, expected_rows = run_sql(folder, build_statement(name))
    assert result.columns == expected_columns
    assert format_column_types(result) == COLUMN_TYPES[name]
    assert_same_rows(collect_sorted(result), expected_rows, f"over {folder}")
    assert expected_rows or not needs_rows
    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.fixture(scope="module")
def ordinary_plans(request, spark, small_tables, messy_tables, empty_tables):
    def check_all_datasets(name):
        check_query(spark, name, messy_tables, needs_rows=True)
        check_query(spark, name, small_tables)
        check_query(spark, name, empty_tables)

    return run_queries_concurrently(request, check_all_datasets)


@pytest.fixture(scope="module")
def huge_plans(request, spark, tmp_path_factory):
    folder = write_multi_file_tables(
        tmp_path_factory.mktemp("scattered"), 3, **generate_messy_rows()
    )
    with planned_as_if_huge(spark):
        return run_queries_concurrently(
            request, lambda name: check_query(spark, name, folder)
        )


@pytest.mark.parametrize("name", sorted(find_queries().keys() - QUERIES.keys()))
def test_query_without_reference_sql_matches_schema_snapshot(spark, name, empty_tables):
    assert (
        format_column_types(find_queries()[name](spark, empty_tables))
        == COLUMN_TYPES[name]
    )


@pytest.mark.parametrize("name", ["match_orphan_payments", "unpaid_backlog_daily"])
def test_prefiltering_items_preserves_results(spark, name, messy_tables, monkeypatch):
    monkeypatch.setattr("tallyloom.sources.source.NARROW_OVER_BYTES", 0)
    check_query(spark, name, messy_tables)
