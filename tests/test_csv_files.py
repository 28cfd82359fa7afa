"""CSV files parse identically whether read by a single task or split across tasks."""

import csv
import itertools
import random

import pytest

from tallyloom.errors import UnreadableSourceError
from tallyloom.session import session_settings
from tallyloom.sources.catalog import ORDER_ITEMS, ORDERS, PRODUCTS
from tallyloom.sources.csv_files import (
    locate_csv_export,
    read_csv,
    read_delivery_lines,
    refusals_as_errors_of,
    write_csv,
)
from tests.support import assert_same_rows, make_df, collect_sorted

# The edge-case values and malformed files below are synthetic.
TEXT_FRAGMENTS = ['"', ",", "\n", "a", " ", "\\", "é"]
EDGE_CASE_VALUES = [
    "".join(p) for n in (1, 2, 3) for p in itertools.product(TEXT_FRAGMENTS, repeat=n)
]


@pytest.fixture(params=["whole", "split"])
def either_reader(request, spark):
    with max_partition_bytes(spark, {"whole": 2**27, "split": 1000}[request.param]):
        yield request.param


@pytest.fixture(params=[2**27, 9], ids=["whole", "split"])
def read_file(request, spark, tmp_path):
    """Return a function that reads CSV content as one split or with about one line per split."""

    def write_and_read(content):
        (tmp_path / "last.csv").write_bytes(content.encode())
        with max_partition_bytes(spark, request.param), refusals_as_errors_of(ORDERS):
            return collect_sorted(read_csv(spark, str(tmp_path)))

    return write_and_read


def max_partition_bytes(spark, num_bytes):
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(num_bytes)}
    )


def write_with_python(path, rows, **dialect):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, **dialect).writerows([("x", "y"), *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_python_csv_writer_output(spark, tmp_path, either_reader, line_end):
    rows = list(
        zip(
            EDGE_CASE_VALUES,
            random.Random(3).sample(EDGE_CASE_VALUES, len(EDGE_CASE_VALUES)),
        )
    )
    rows += [
        ("long\n" * 900, None),
        (None, None),
        ("NA", "#1"),
        ("#", "x,y"),
        ("x", "y"),
    ]
    write_with_python(tmp_path / "1.csv", rows, lineterminator=line_end)
    write_with_python(
        tmp_path / "2.csv", rows[:50], lineterminator=line_end, quoting=csv.QUOTE_ALL
    )
    df = read_csv(spark, str(tmp_path))
    assert_same_rows(collect_sorted(df), rows + rows[:50])
    assert (df.rdd.getNumPartitions() > 2) == (either_reader == "split")


@pytest.mark.parametrize(
    "content, rows",
    [
        ('x,y\n5" nail,"a,b"\n\nshort\n', [('5" nail', "a,b"), ("short", None)]),
        (
            'x,y\n1,5"\n2,"a\nb"\n3,6" nail\n',
            [("1", '5"'), ("2", "a\nb"), ("3", '6" nail')],
        ),
        ("x,y\n1,a\r\n2,NA\r\n3,\r\n", [("1", "a"), ("2", "NA"), ("3", None)]),
        ("x,y\r\n1,a\n2,b\r\n3,c\n", [("1", "a"), ("2", "b"), ("3", "c")]),
        ("\nx,y\n1,a\n   \n2,b\n", [("1", "a"), ("2", "b")]),
        ('"x\n1",y\r\n"a\r\n\r\n","\n"\r\n"",b', [(None, "b"), ("a\r\n\r\n", "\n")]),
    ],
    ids=[
        "short",
        "stray quotes",
        "CRLF records",
        "CRLF header",
        "blank lines",
        "quoted line ends",
    ],
)
def test_parses_same_records_regardless_of_split_size(read_file, content, rows):
    assert read_file(content) == rows


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            'x,y\n1,a\n2,"open\n3,b\n4,c\n',
            "a quote in line 3 is never closed in .*last.csv",
        ),
        ('x,y\n2,"open\n3,"b"\n4,c\n', "a record is badly quoted"),
        ('x,y\n1,"a"b,c,d\n', "a record is badly quoted"),
        ("x,y\n1,2,3\n", "more than 2 fields"),
        ("x,y\r1,2\r", "header is badly quoted or ended"),
    ],
    ids=[
        "open quote",
        "closed by the next",
        "text after a quote",
        "surplus",
        "no line feeds",
    ],
)
def test_rejects_malformed_file_regardless_of_split_size(read_file, content, complaint):
    with pytest.raises(UnreadableSourceError, match=complaint):
        read_file(content)


def test_rejects_files_with_mismatched_headers(tmp_path, read_file):
    (tmp_path / "1.csv").write_text('x,y\n1,"two\nlines"\n')
    with pytest.raises(UnreadableSourceError, match="another header"):
        read_file("y,x\n1,2\n")


def test_duplicate_and_empty_column_names_get_position_suffix(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a.b,,x,X,x\n")
    assert read_csv(spark, str(tmp_path)).columns == ["a.b", "_2", "x", "X_4", "x_5"]


def test_write_csv_round_trips_through_python_and_spark(spark, tmp_path):
    rows = [(value, "NA") for value in EDGE_CASE_VALUES] + [
        ("a\r\nb\r", "x" * 40_000),
        ("", None),
    ]
    write_csv(
        make_df(spark, "x string, y string", [("earlier", "output")]), str(tmp_path)
    )
    write_csv(make_df(spark, "x string, y string", rows).repartition(2), str(tmp_path))
    parsed_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_rows += [(row["x"], row["y"]) for row in csv.DictReader(file)]
    assert_same_rows(parsed_rows, [(x, y or "") for x, y in rows])
    assert_same_rows(
        collect_sorted(read_csv(spark, str(tmp_path))),
        [(x or None, y) for x, y in rows],
    )


def test_locates_export_by_file_name(spark, tmp_path):
    for name in ("shop_orders_2024.csv", "shop_order_items.csv.gz", "reorders.csv"):
        (tmp_path / name).touch()
    (tmp_path / "a_products.csv").touch()
    (tmp_path / "b_products.csv").touch()
    assert locate_csv_export(spark, str(tmp_path), ORDERS).endswith(
        "shop_orders_2024.csv"
    )
    assert locate_csv_export(spark, str(tmp_path), ORDER_ITEMS).endswith("items.csv.gz")
    with pytest.raises(UnreadableSourceError, match="several"):
        locate_csv_export(spark, str(tmp_path), PRODUCTS)


def test_delivery_lines_are_numbered_across_tasks(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 601)]
    (tmp_path / "orders 1+é.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "refunds.csv").write_text("id\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_sorted(read_delivery_lines(spark, str(tmp_path)))
    expected = [("orders 1+é.csv", "orders", *entry) for entry in enumerate(lines, 1)]
    assert actual == [*expected, ("refunds.csv", "unknown", 1, "id")]
