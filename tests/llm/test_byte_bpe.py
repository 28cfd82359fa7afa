"""Test that per-word BPE encoding matches whole-text encoding and decodes back to the input."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from tallyloom.llm.pre_tokens import SPLIT_PATTERN
from tallyloom.llm.queries import encoding_round_trip
from tallyloom.llm.varints import pack_varints, unpack_varints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    tokenizer_path,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_sorted


def make_reference_encoder(vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("max_common_words", [0, 200])
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, max_common_words):
    unicode_text = "".join(
        f"a{chr(codepoint)}'s {chr(codepoint)} " for codepoint in range(0x870)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        *(generate_text(seed % 20, 200) for seed in range(30)),
    ]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (6, texts[7]),
        (None, texts[6]),
        (None, texts[8]),
    ]
    encoded_df = encode_texts(documents(spark, rows), vocabulary, max_common_words)
    encode = make_reference_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted(decode_ids(encoded_df, vocabulary)), expected)


def test_report_hashes_token_ids_and_decoded_bytes(spark, vocabulary, small_tables):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in read_stored_rows(small_tables, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_sorted(encoding_round_trip(spark, small_tables)), expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([[64, 65], [], None, [64, None], [-1], [50_256]])
    decoded_df = decode_ids(
        make_df(spark, "n int, ids array<int>, decoded int", rows), vocabulary
    )
    assert [row[1] for row in collect_sorted(decoded_df, "n", "decoded")] == [
        b"ab",
        b"",
        *[None] * 4,
    ]


def test_empty_table(spark, tmp_path):
    assert encoding_round_trip(spark, write_corpus(tmp_path)).collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**31 - 1)), min_size=1))
def test_varints_round_trip(lists):
    array = pa.array(lists, pa.list_(pa.int32()))
    values, offsets = unpack_varints(
        pack_varints(np.array(array.values), np.array(array.offsets))
    )
    assert pa.ListArray.from_arrays(offsets, values).to_pylist() == lists
