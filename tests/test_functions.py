"""Compare column expressions with plain Python on synthetic valid and malformed strings."""

import hashlib
import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tallyloom.functions.csv_text import csv_fields, header_fields
from tallyloom.functions.hashing import in_holdout, key_bucket
from tallyloom.functions.numbers import money, percentage
from tallyloom.functions.places import place_key
from tallyloom.functions.text import MISSING_MARKERS, WHITE_SPACE, is_missing, trimmed
from tallyloom.functions.times import (
    EXPORT_TIME_FORMATS,
    parse_first_matching_format,
    parse_time,
)
from tests.support import make_df, collect_sorted


def evaluate(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(col("text"))).collect())


def assert_maps(spark, column_fn, expected):
    assert evaluate(spark, column_fn, expected) == expected


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(parts)
        for n in lengths
        for parts in itertools.product(alphabet, repeat=n)
    ]


def test_is_missing_requires_exact_marker_match(spark):
    missing = dict.fromkeys([None, "", *MISSING_MARKERS], True)
    present = dict.fromkeys(
        [" ", " NA", "na", "NONE", "#N/A N/A ", "0", "null" * 9], False
    )
    assert len(MISSING_MARKERS) == 18
    assert_maps(spark, is_missing, missing | present)


def test_trimmed_matches_python_strip(spark):
    texts = generate_all_strings(
        [" ", "\x1f", "\xa0", "\u3000", "\u200b", "\x00", "\x7f", "a", "~", "é"], 3
    )
    texts += [f"{space}a b{space}" for space in WHITE_SPACE]
    assert len(WHITE_SPACE) == 29
    assert_maps(spark, trimmed, {None: None} | {text: text.strip() for text in texts})


def reference_parse_money(text):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    amount = Decimal(text.strip())
    return (
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) < 10**16
        else None
    )


def test_money_matches_python_reference_on_all_short_strings(spark):
    texts = generate_all_strings(
        ["0", "5", ".", "-", "+", "e", "d", " ", "\x01", "٣"], 4
    )
    assert_maps(spark, money, {text: reference_parse_money(text) for text in texts})


def test_money_edge_cases(spark):
    expected = {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "\u30001.5E2\xa0": Decimal("150.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0" * 60 + "1.5": Decimal("1.50"),
        "1.00" + "4" * 60: Decimal("1.00"),
        "0e999": Decimal(0),
        "1e-99999999": Decimal(0),
        "1e99999999": None,
        "1e99999999999999": None,
        "12,50": None,
        "NaN": None,
        "Infinity": None,
    }
    assert_maps(spark, money, expected)


def test_iso_timestamps_must_be_complete_and_valid(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05 24:00:00",
        "now",
    ]
    invalid += [
        "2024-01-05 10:00:00Z",
        "2024-01-05 10:00:00.1234567",
        "0000-01-01",
        "2024",
    ]
    expected = {
        None: None,
        "2024-02-29": datetime(2024, 2, 29),
        "\xa02024-01-05T10:00:00.5\n": datetime(2024, 1, 5, 10, 0, 0, 500_000),
    }
    assert_maps(spark, parse_time, expected | dict.fromkeys(invalid))


def test_parses_first_matching_format_without_dst_shift(spark):
    expected = {
        "03/04/2024 10:00:00": datetime(2024, 4, 3, 10),
        "04/13/2024 10:00:00": datetime(2024, 4, 13, 10),
        "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 05.04.2024": datetime(2024, 4, 5),
        "05x04x2024": None,
        "13/13/2024 10:00:00": None,
        "01/01/2024 24:00:00": None,
        "01.01.0000": None,
    }
    assert_maps(
        spark,
        lambda text: parse_first_matching_format(text, EXPORT_TIME_FORMATS),
        expected,
    )


def test_time_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_time(col("text"), "MM/yyyy")


def test_csv_fields_unquotes_values_and_returns_null_for_malformed_lines(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" nail,a""b,c\\': ['5" nail', 'a""b', "c\\"],
        ' "a,b"': [' "a', 'b"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"open,b': None,
        '"closed"early,b': None,
        '"': None,
    }
    assert_maps(spark, csv_fields, expected)


def test_header_fields_strips_one_byte_order_mark(spark):
    expected = {
        '\ufeff"a", b': ["a", " b"],
        "\ufeff\ufeffa": ["\ufeffa"],
        "\ufeff": [],
        '"a': [],
    }
    assert_maps(spark, header_fields, expected)


def test_place_key_ignores_accents_hyphens_and_spacing(spark):
    city_variants = dict.fromkeys(
        ["são vau", "sa\u0303o vau", "-sao - vau", "sao  vau"], "sao vau"
    )
    assert_maps(spark, place_key, city_variants | {"søn": "søn", "": "", None: None})


def test_bucket_and_holdout_assignment_match_md5_reference(spark):
    digests = {
        key: hashlib.md5(key.encode()).hexdigest()
        for key in generate_all_strings("aé1", 4)
    }
    assert_maps(
        spark,
        key_bucket,
        {key: int(md5[:8], 16) % 1000 for key, md5 in digests.items()},
    )
    expected_holdout = {key: md5[0] in "012" for key, md5 in digests.items()}
    assert_maps(spark, in_holdout, expected_holdout | {None: False})


def test_percentage_rounds_half_up(spark):
    df = make_df(spark, "part long, whole long", [(0, 0), (1, 16), (3, 2000), (5, 4)])
    percentages_df = df.select(percentage(col("part"), col("whole")))
    assert collect_sorted(percentages_df) == [(0.0,), (0.2,), (6.3,), (125.0,)]
