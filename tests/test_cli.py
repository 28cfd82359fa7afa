"""Tests for the CLI commands, run in the shared test Spark session."""

import shutil
from pathlib import Path

from tallyloom.cli import find_queries, main
from tallyloom.sources.catalog import PRODUCTS
from tallyloom.statements import build_statement
from tallyloom.streaming.intake import CleaningStream
from tests.support import assert_matches_sql, collect_sorted


def test_sample_can_be_reconciled_imported_and_queried(spark, tmp_path, capsys):
    exports, tables, output = (
        str(tmp_path / name) for name in ("exports", "tables", "output")
    )
    assert main(["sample", "--orders", "500", "--output", exports]) == 0
    assert main(["reconcile", "--input", exports, "--output", output]) == 0
    assert main(["import-exports", "--input", exports, "--output", tables]) == 0
    assert (
        main(
            ["query", "reconciliation_stats", f"--input={tables}", f"--output={output}"]
        )
        == 0
    )
    assert "pct_reconciled" in capsys.readouterr().out
    stats = spark.read.parquet(f"{output}/reconciliation_stats.parquet").first()
    assert (
        stats.orders_after_join
        == spark.read.parquet(f"{output}/reconciled.parquet").count()
    )
    assert min(stats.orders_dropped_no_items, stats.orders_dropped_no_payment) > 0


def test_delivery_can_be_imported_and_quarantined(spark, tmp_path):
    files, tables, output = (tmp_path / name for name in ("files", "tables", "output"))
    files.mkdir()
    (files / "products_1.csv").write_text(
        "product_id,product_category_name\np1,toys\np2\n"
    )
    assert main(["import-delivery", f"--input={files}", f"--output={tables}"]) == 0
    assert (
        main(
            ["query", "quarantine_bad_rows", f"--input={tables}", f"--output={output}"]
        )
        == 0
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine.parquet")
    assert collect_sorted(quarantine_df, "line_no", "reason") == [(3, "malformed")]


def test_stream_processes_available_data_and_exits(spark, small_tables, tmp_path):
    (tmp_path / "raw_products").mkdir()
    shutil.copy(f"{small_tables}/raw_products.parquet", tmp_path / "raw_products")
    output = str(tmp_path / "output")
    assert (
        main(["stream", "clean_products", f"--input={tmp_path}", f"--output={output}"])
        == 0
    )
    cleaned_df = CleaningStream(spark, output, PRODUCTS).result()
    assert_matches_sql(cleaned_df, small_tables, build_statement("clean_products"))


def test_stream_fails_without_required_tables_option(caplog):
    assert main(["stream", "monthly_volume", "--input=landing", "--output=output"]) == 1
    assert "--tables" in caplog.text


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(
        find_queries()
    )
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in find_queries() if f"`{name}`" not in readme] == []
