"""Tests for the files and logs that jobs write in addition to the rows they return."""

from decimal import Decimal

import pytest

from tallyloom.plans.audit.rejections import rejected_rows
from tallyloom.plans.deliveries.intake import (
    quarantine_bad_rows,
    reconcile_export_files,
)
from tallyloom.plans.deliveries.reading import remap_export_columns
from tallyloom.plans.jobs.sinks import parquet_sink
from tallyloom.plans.reporting.report import quality_report
from tallyloom.sources.catalog import SOURCES
from tallyloom.sources.delivery import LINE_KEY_COLUMNS
from tallyloom.statements import build_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    run_sql,
    write_tables,
)


def read_output(spark, output_dir, table_name):
    return spark.read.parquet(f"{output_dir}/{table_name}.parquet")


def write_delivery_as_tables(input_dir, output_dir):
    """Write well-formed records from accepted export files to the five raw tables, using only SQL."""
    write_tables(output_dir)
    for spec in SOURCES:
        select_list = ", ".join(
            f"cell['{column}'] AS {column}" for column in spec.layout.names
        )
        records_sql = f"""SELECT {select_list} FROM ({build_statement("delivered_records")})
                      WHERE accepted AND well_formed AND source_name = '{spec.name}'"""
        with connect_duckdb(input_dir) as conn:
            conn.sql(records_sql).write_parquet(f"{output_dir}/raw_{spec.name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("tables", ["small_tables", "messy_tables", "empty_tables"])
def test_export_file_reconciliation_matches_raw_table_reconciliation(
    spark, tables, request, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    output_dir = str(tmp_path / "output")
    reconciled_df = reconcile_export_files(spark, input_dir, output_dir)
    raw_tables_dir = write_delivery_as_tables(input_dir, tmp_path / "records")
    assert_matches_sql(
        reconciled_df, raw_tables_dir, build_statement("reconciled_orders")
    )
    counters_df = read_output(spark, output_dir, "counters")
    assert_matches_sql(
        counters_df, raw_tables_dir, build_statement("reconciliation_stats")
    )
    quarantine_sql = (
        f"FROM ({build_statement('quarantine_bad_rows')}) WHERE reason != 'bad_value'"
    )
    assert_matches_sql(
        read_output(spark, output_dir, "quarantine"), input_dir, quarantine_sql
    )


def test_every_record_is_either_loaded_or_quarantined(spark, messy_tables, tmp_path):
    line_keys = collect_sorted(
        quarantine_bad_rows(spark, messy_tables, str(tmp_path)),
        "source_name",
        *LINE_KEY_COLUMNS,
    )
    for spec in SOURCES:
        loaded_df = read_output(spark, tmp_path, spec.name)
        line_keys += [
            (spec.name, *row) for row in collect_sorted(loaded_df, *LINE_KEY_COLUMNS)
        ]
    line_keys_sql = "SELECT source_name, file_name, line_no FROM export_lines"
    _, expected = run_sql(
        messy_tables, f"{line_keys_sql} WHERE line_no > 1 AND line_text != ''"
    )
    assert_same_rows(line_keys, expected)


def test_loaded_records_are_typed_and_keep_their_extra_columns(spark, tmp_path):
    lines = ["till,payment_value,payment_type,order_id", '7," 1.005",NA,o1']
    export_lines = [
        ("a.csv", "payments", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    quarantine_bad_rows(
        spark, write_tables(tmp_path / "in", export_lines=export_lines), str(tmp_path)
    )
    [record] = read_output(spark, tmp_path, "payments").collect()
    assert (record.payment_value, record.payment_type) == (Decimal("1.01"), None)
    assert record.other_values == {"till": "7"}


def test_reports_files_missing_columns_after_alias_mapping(
    spark, messy_tables, tmp_path, caplog
):
    remap_export_columns(spark, messy_tables, str(tmp_path))
    rejected_df = read_output(spark, tmp_path, "rejected_files")
    missing_columns_by_file = dict(
        collect_sorted(rejected_df, "file_name", "missing_columns")
    )
    assert missing_columns_by_file.keys() == {
        "lacking",
        "empty header",
        "broken header",
    }
    assert missing_columns_by_file["lacking"] == "order_id"
    assert "rejected order_items file lacking: lacks order_id" in caplog.text


def test_rejected_rows_are_written_with_source_columns(spark, tmp_path):
    orders = [("o1", "c1", "shipped"), ("o1", "c1", "shipped"), (" o2", "c2", "lost")]
    rejected_rows(
        spark, write_tables(tmp_path / "in", raw_orders=orders), str(tmp_path)
    )
    assert collect_sorted(
        read_output(spark, tmp_path, "orders"), "order_id", "customer_id", "reason"
    ) == [
        (" o2", "c2", "invalid_status"),
        ("o1", "c1", "duplicate"),
        ("o1", "c1", "no_items"),
        ("o1", "c1", "no_payment"),
    ]


def test_parquet_sink_overwrites_all_monthly_partitions(
    spark, small_tables, messy_tables, tmp_path
):
    parquet_sink(spark, small_tables, str(tmp_path))
    months = collect_sorted(
        parquet_sink(spark, messy_tables, str(tmp_path)), "purchase_month"
    )
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("*.parquet/*") if path.is_dir()
    )
    assert partition_dirs == [f"purchase_month={month}" for (month,) in months]


def test_report_escapes_markdown_in_labels(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        raw_orders=[("o", "c", "shipped")],
        raw_order_items=[("o", 1, "p")],
        raw_payments=[("o", 1, "card", 1, "1234.5")],
        raw_customers=[("c", None, None, None, None, " ")],
        raw_products=[("p", "a|b\n<i>")],
    )
    quality_report(spark, input_dir, str(tmp_path))
    report_text = (tmp_path / "report.md").read_text()
    assert report_text.endswith(
        "| Category | (blank) |\n| --- | ---: |\n| a\\|b \\<i> | 1,234.50 |\n"
    )


def test_report_does_not_truncate_large_crosstab(spark, tmp_path):
    ids = [f"{index:04}" for index in range(1001)]
    input_dir = write_tables(
        tmp_path / "in",
        raw_orders=[(key, key[-1], "shipped") for key in ids],
        raw_order_items=[(key, 1, key) for key in ids],
        raw_payments=[(key, 1, "card", 1, "1") for key in ids],
        raw_customers=[
            (digit, None, None, None, None, digit) for digit in "0123456789"
        ],
        raw_products=zip(ids, ids),
    )
    quality_report(spark, input_dir, str(tmp_path))
    expected_cells = {
        key: " | ".join(f"{key[-1] == digit:.2f}" for digit in "0123456789")
        for key in ids
    }
    lines = (tmp_path / "report.md").read_text().splitlines()
    assert lines[-1001:] == [f"| {key} | {expected_cells[key]} |" for key in ids]


def test_every_rejected_file_is_logged(spark, tmp_path, caplog):
    lines = [(f"{index}.csv", "order_items", 1, "sku") for index in range(101)]
    remap_export_columns(
        spark, write_tables(tmp_path / "in", export_lines=lines), str(tmp_path)
    )
    assert all(
        f"file {file_name}: lacks order_id," in caplog.text for file_name, *_ in lines
    )
