"""Test that vectorised text splitting matches per-text pattern matching."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.pre_tokens import SPLIT_PATTERN, pre_tokens
from tallyloom.llm.texts import Words, find_matching_lines

TEXT_FRAGMENTS = [*" \n\t'sldA7.é漢🙂½\x00\x1f\x85\xa0\u3000", "re", "abcdefgh"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def make_sliced_array(texts):
    return pa.array(["before", *texts, "after"])[1:-1]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS, st.sampled_from([SPLIT_PATTERN, r"\p{L}+|\p{N}"]))
def test_pre_tokens_match_regex_findall(texts, pattern):
    expected = [regex.findall(pattern, text) for text in texts]
    assert pre_tokens(make_sliced_array(texts), pattern).to_pylist() == expected


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_lowercased_words_are_equal(texts):
    texts = [*texts, *(text.encode().upper().decode() for text in texts)]
    expected = [
        (text_idx, word)
        for text_idx, text in enumerate(texts)
        for word in text.encode().lower().split()
    ]
    words = Words.of(make_sliced_array(texts))
    assert words.text_numbers().tolist() == [text_idx for text_idx, _ in expected]
    pairs = {
        (word, word_hash) for (_, word), word_hash in zip(expected, words.hashes())
    }
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_matching_lines_include_text_index_and_offset(texts):
    expected = [
        (text_idx, match.start(), match[0])
        for text_idx, text in enumerate(texts)
        for match in regex.finditer(".*7.*", text)
    ]
    assert list(find_matching_lines(make_sliced_array(texts), "7")) == expected
