"""End-to-end CSV job tests on a synthetic dataset small enough to verify by hand."""

import logging
from decimal import Decimal

import pytest

from tallyloom.cli import main
from tallyloom.plans.jobs.imports import import_exports
from tallyloom.plans.jobs.reconcile_csv import reconcile_csv_folder
from tallyloom.plans.reconciliation.orders import reconciled_orders
from tallyloom.sources.catalog import ORDER_ITEMS, ORDER_UPDATES_SCHEMA
from tallyloom.sources.exports import read_table
from tests.support import collect_sorted

EXPORTS = {
    "orders": """\
order_status,order_id,customer_id,order_purchase_timestamp,note
delivered,o1,c1,2024-01-15 10:00:00,"ring ""twice"",
then wait"
delivered,o1,c1,2024-01-15 10:00:00,"ring ""twice"",
then wait"
" shipped ",o2,c2,2024-03-01 00:00:00,
canceled,o3,c3,not-a-date,
invoiced,o4,c9,2024-03-31 23:59:59,
processing,o5,c1,2024-01-20 00:00:00,
delivered,o6,c1,2024-01-21 00:00:00,
delivered,o7,c1,2024-01-22 00:00:00,
Delivered,o8,c1,2024-01-23 00:00:00,
,o9,c1,2024-01-24 00:00:00,
""",
    "order_items": """\
order_id,product_id,price,freight_value
o1,p1,10.00,2.00
o1,p1,10.0,2
o1,p1,12.00,2.00
o1,p2,99.00,3.00
o2,p3,,-5.00
o3,p2,-7.00,
o3,,4.00,1.00
o4,p1,20.00,1.00
o6,p1,5.00,1.00
o99,p1,1.00,1.00
""",
    "payments": """\
order_id,payment_type,payment_value
o1,card,50.00
o1," card ",50.00
o1,bank_slip,28.00
o2,wallet,-3.00
o3,,5.00
o4,wallet,21.00
o4,bank_slip,
o5,wallet,9.00
""",
    "customers": """\
customer_id,customer_city,customer_state,note
c1," Vila Torquel",vk,regular
c2,,,
c3,NA,LQ,
""",
    "products": "product_id,product_category_name\np1,toys\np2,lamps\np3,\n",
}


def write_exports(folder, **overrides):
    folder.mkdir()
    for name, text in (EXPORTS | overrides).items():
        if text is not None:
            (folder / f"shop_{name}_export.csv").write_text(text)
    return str(folder)


def read_report_metrics(spark, output):
    rows = spark.read.parquet(f"{output}/report_figures.parquet").collect()
    return {(row.row_key, row.metric): row.value for row in rows}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("job")
    reconcile_csv_folder(spark, write_exports(folder / "in"), str(folder / "out"))
    return folder / "out"


def test_reconciled_table(spark, output):
    df = spark.read.parquet(f"{output}/reconciled.parquet")
    total_cols = ("total_price", "total_freight", "n_items", "total_paid")
    assert collect_sorted(
        df, "order_id", *total_cols, "payment_type", "dominant_category"
    ) == [
        ("o1", 121, 7, 3, 128, "card", "toys"),
        ("o2", 0, -5, 1, 0, "wallet", "uncategorized"),
        ("o3", 4, 1, 1, 5, None, "lamps"),
        ("o4", 20, 1, 1, 21, "bank_slip", "toys"),
    ]
    assert collect_sorted(
        df, "order_id", "customer_city", "customer_state", "note_x", "note_y"
    ) == [
        ("o1", "vila torquel", "VK", 'ring "twice",\nthen wait', "regular"),
        ("o2", "unknown", "UNKNOWN", None, None),
        ("o3", "unknown", "LQ", None, None),
        ("o4", None, None, None, None),
    ]


def test_report(spark, output):
    metrics = read_report_metrics(spark, output)
    assert {
        metric: value for (key, metric), value in metrics.items() if key == "all"
    } == {
        "orders_in": 7,
        "order_items_in": 9,
        "payments_in": 8,
        "orders_after_join": 4,
        "orders_dropped_no_items": 2,
        "orders_dropped_no_payment": 2,
        "pct_reconciled": Decimal("57.1"),
    }
    report = (output / "report.md").read_text()
    assert (
        "| 2024-01 | 1 | 128.00 |\n| 2024-02 | 0 | 0.00 |\n| 2024-03 | 2 | 21.00 |"
        in report
    )
    assert "| Category | LQ | UNKNOWN | VK |" in report
    assert "| lamps | 5.00 | 0.00 | 0.00 |\n| toys | 0.00 | 0.00 | 128.00 |" in report


def test_rerun_overwrites_partial_output_of_interrupted_run(
    spark, output, tmp_path, caplog
):
    partial_output = tmp_path / "out" / "reconciled.parquet"
    (partial_output / "_temporary").mkdir(parents=True)
    (partial_output / "part-0.parquet").write_text("cut short")
    with caplog.at_level(logging.INFO, "tallyloom"):
        df = reconcile_csv_folder(
            spark, write_exports(tmp_path / "in"), str(tmp_path / "out")
        )
    assert collect_sorted(df) == collect_sorted(
        spark.read.parquet(f"{output}/reconciled.parquet")
    )
    assert (tmp_path / "out" / "report.md").read_text() == (
        output / "report.md"
    ).read_text()
    assert "order_items: dropped 1 repeated rows" in caplog.text
    assert "wrote 4 rows" in caplog.text


def test_header_only_exports_produce_zero_counters(spark, tmp_path):
    headers = {name: text.splitlines()[0] for name, text in EXPORTS.items()}
    folder = write_exports(tmp_path / "in", **headers)
    output = str(tmp_path / "out")
    assert reconcile_csv_folder(spark, folder, output).count() == 0
    assert list(read_report_metrics(spark, output).values()) == [0] * 7


@pytest.mark.parametrize(
    "payments, complaint",
    [
        (None, "cannot read source 'payments'"),
        ("", "'payments'"),
        (
            "order_id,PAYMENT_TYPE\n",
            "'payments' lacks required columns: payment_type, payment_value",
        ),
        (
            EXPORTS["payments"] + "o1,card,12,50\n",
            "'payments': a record has more than 3 fields",
        ),
        (
            EXPORTS["payments"].replace("o2,", 'o2,"'),
            "'payments': a quote in line 5 is never",
        ),
    ],
    ids=["absent", "empty", "columns absent", "surplus field", "open quote"],
)
@pytest.mark.parametrize("job", ["reconcile", "import-exports"])
def test_invalid_export_fails_before_writing(
    spark, tmp_path, caplog, job, payments, complaint
):
    folder = write_exports(tmp_path / "in", payments=payments)
    assert main([job, "--input", folder, "--output", str(tmp_path / "out")]) == 1
    assert complaint in caplog.text
    assert not (tmp_path / "out").exists()


def test_type_inference_deduplicates_numerically_equal_rows(spark, tmp_path):
    orders = "order_id,customer_id,order_status,order_purchase_timestamp,boxes\no1,c1,shipped,, 7\n"
    items = "order_id,product_id,price,freight_value,unit\no1,p,5,0,1\no1,p,5,0,1.0\no1,p,5,0,2\n"
    folder = write_exports(tmp_path / "in", orders=orders, order_items=items)
    assert (
        main(
            ["reconcile", "--infer-types", f"--input={folder}", f"--output={tmp_path}"]
        )
        == 0
    )
    df = spark.read.parquet(f"{tmp_path}/reconciled.parquet")
    assert collect_sorted(df, "boxes", "total_price") == [(7, 10)]


def test_import_parses_integers_and_quarantines_invalid_records(
    spark, tmp_path, caplog
):
    valid = ["1.0", "2.0", " 3e1", "NA"]
    invalid = ["2.5", f"1.{'0' * 40}1", "3e9", " ", "x"]
    items = "".join(f"{number},o1,p1,10,0\n" for number in valid + invalid)
    folder = write_exports(
        tmp_path / "in",
        order_items=f"item_number,order_id,product_id,price,freight_value\n{items}",
        category_translations="category_english,product_category_name,by\n games ,toys,NA\n,,\n",
        late_payments="order_id,payment_type,payment_value,received_at\n"
        "o6,card,6,2024-03-10T02:30:00.5\no7,card,7,soon\n",
    )
    with caplog.at_level(logging.INFO, "tallyloom"):
        imported = import_exports(spark, folder, str(tmp_path))

    assert collect_sorted(
        imported.where("table_name NOT LIKE 'raw%'").selectExpr("to_json(cells)")
    ) == [
        ('["o6",null,"card",null,"6","2024-03-10 02:30:00.500000"]',),
        ('["toys"," games ","NA"]',),
        ("[null,null,null]",),
    ]
    stored_items = read_table(spark, str(tmp_path), "raw_order_items")
    assert stored_items.schema == ORDER_ITEMS.layout
    assert collect_sorted(stored_items, "item_number") == [(None,), (1,), (2,), (30,)]
    assert collect_sorted(reconciled_orders(spark, str(tmp_path)), "total_price") == [
        (40,)
    ]
    quarantine = read_table(spark, str(tmp_path), "import_quarantine")
    assert collect_sorted(
        quarantine.selectExpr("table_name", "misfits", "record[misfits]")
    ) == [
        ("late_payments", "received_at", "soon"),
        *(("raw_order_items", "item_number", text) for text in sorted(invalid)),
    ]
    assert "raw_order_items: read 9 records, stored 4, quarantined 5" in caplog.text
    order_updates = read_table(spark, str(tmp_path), "order_updates")
    assert order_updates.schema == ORDER_UPDATES_SCHEMA and order_updates.isEmpty()
