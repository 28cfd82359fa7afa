"""Test that licence names and notices are detected at any position, without false positives."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.licence_texts import LICENCE_NOTICES
from tallyloom.llm.licences import scan_licences
from tallyloom.llm.queries import licence_report
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted

LICENCE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_report(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in LICENCE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.encode().split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan_licence_spans(spark, texts, **options):
    scanned_df = scan_licences(documents(spark, enumerate(texts)), **options)
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted(scanned_df, "doc_id", "licences")
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=16))
def test_automaton_finds_longest_match_and_occurrences(templates, text):
    automaton = SuffixAutomaton(templates, [2] * len(templates))
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = {
            (template_id, stop): max(
                n for n in range(end + 1) if t[:stop].endswith(text[end - n : end])
            )
            for template_id, t in enumerate(templates)
            for stop in range(1, len(t) + 1)
        }
        assert length == max(match_lengths.values(), default=0)
        expected = [
            (*location, count)
            for location, count in match_lengths.items()
            if count >= 2
        ]
        assert sorted(automaton.occurrences(state, length)) == expected


def test_report_matches_naive_search_for_base_licence_names(
    spark, tmp_path, small_tables
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for text, in read_stored_rows(small_tables, "documents", "text")),
        "MIT License",
        "mit-license, MIT_LICENSE;Apache\nLicense mit mit license",
        "a permit license, the MIT licenses, émit license, general public",
        "license: split from the text before by its end. MIT",
        *(notice for notices in LICENCE_NOTICES.values() for notice in notices),
    ]
    report_df = licence_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert "Exchange" not in get_physical_plan(report_df)
    for row, text in zip(sorted(report_df.collect()), texts, strict=True):
        assert row[1:6] == reference_report(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_distinguishes_similar_licence_notices(spark):
    texts = [
        f"{generate_text(1, 30)} {notices[-1]} {generate_text(2, 30)}"
        for notices in LICENCE_NOTICES.values()
    ]
    for label, spans in zip(LICENCE_NOTICES, scan_licence_spans(spark, texts)):
        notices = [(span[0], span[2], span[4]) for span in spans if span[1] == "notice"]
        assert notices == [(label, 30, 1.0)]


def test_chains_partial_matches_only_in_order_and_across_small_gaps(spark):
    first, second = "a b c d e", "f g h i j"
    texts = [
        f"x {first} new words {second}",
        "a b c d X f g h i j",
        f"{first} {'x ' * 21} {second}",
        f"{second} {first}",
        f"{first} {second} {first} {second} WTFPL",
    ]
    templates = {"names": {"w": ["wtfpl"]}, "notices": {"own": [f"{first} {second}"]}}
    assert scan_licence_spans(spark, texts, **templates) == [
        [("own", "notice", 1, 13, 1.0)],
        [("own", "notice", 0, 10, 0.9)],
        [],
        [],
        [
            ("own", "notice", 0, 10, 1.0),
            ("own", "notice", 10, 20, 1.0),
            ("w", "name", 20, 21, 1.0),
        ],
    ]


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = [(None, "MIT license"), (1, "x"), (1, "x")]
    scanned_df = scan_licences(documents(spark, rows)).selectExpr(
        "doc_id", "size(licences)"
    )
    assert collect_sorted(scanned_df) == [(None, 1), (1, 0), (1, 0)]
    assert scan_licences(documents(spark, [])).collect() == []
