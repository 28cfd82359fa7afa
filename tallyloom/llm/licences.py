"""Detect licence names and notices in documents, in a single scan with no shuffle.

All tokenized names and notices are compiled into one suffix automaton. Streaming a text through it
gives the longest template match ending at each word. Sufficiently long matches that occur in order
in both the text and a notice are chained into a span, which is reported if it meets `min_coverage`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.llm.licence_texts import LICENCE_NAMES, LICENCE_NOTICES
from tallyloom.llm.suffix_automaton import SuffixAutomaton
from tallyloom.llm.tasks import apply_in_chunks
from tallyloom.llm.texts import Words, sanitize_text

# Matches ASCII letters and digits, and any non-ASCII character.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

Templates = Mapping[str, Sequence[str]]

_SPANS_TYPE = "array<struct<label: string, kind: string, start: long, end: long, coverage: double>>"


class _Match(NamedTuple):
    """A word sequence shared by a text and a template, with its end offset in each."""

    end: int
    template_end: int
    length: int


class _Span(NamedTuple):
    label: str
    kind: str
    start: int
    end: int
    coverage: float


def scan_licences(
    docs: DataFrame,
    names: Templates = LICENCE_NAMES,
    notices: Templates = LICENCE_NOTICES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add `n_words` and `licences`, the spans matching a licence name or notice in text order.

    Each span has a licence `label`, a `kind` ("name" or "notice"), zero-based word offsets `start`
    and `end` (exclusive), and `coverage`, the fraction of the template's words that matched.
    Matching ignores punctuation and ASCII case. Every occurrence of a name is reported. Among
    notices that mostly overlap, only the one with the highest coverage is kept, with ties going to
    the longer span. Null or empty texts have no spans. Each row is scanned in full, independently.

    Args:
        names, notices: The templates for each licence label.
        min_match: The minimum number of consecutive words in a partial notice match.
        max_gap: The maximum number of words skipped in the text or notice between chained matches.
        min_coverage: The minimum fraction of a notice that a span must match.
    """
    scanner = _LicenceScanner(names, notices, min_match, max_gap, min_coverage)
    scan_result = apply_in_chunks(
        scanner.scan, sanitize_text(), f"struct<n_words: long, spans: {_SPANS_TYPE}>"
    )
    output_columns = {
        "licences": col("licences.spans"),
        "n_words": col("licences.n_words"),
    }
    return docs.withColumn("licences", scan_result).withColumns(output_columns)


class _LicenceScanner:
    def __init__(
        self,
        names: Templates,
        notices: Templates,
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._templates = [
            (label, kind, text)
            for kind, templates in (("name", names), ("notice", notices))
            for label, texts in templates.items()
            for text in texts
        ]
        words = Words.of(
            pa.array([text for *_, text in self._templates], pa.string()), LETTER
        )
        self._vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._lengths = [len(sequence) for sequence in sequences]
        min_lengths = [
            length if kind == "name" else min(length, min_match)
            for length, (_, kind, _) in zip(self._lengths, self._templates)
        ]
        self._automaton = SuffixAutomaton(sequences, min_lengths)
        # Every valid match starts with one of these bigrams or is a single token in `_lone_tokens`.
        self._first_pairs = np.unique(
            [
                self._pair(*sequence[start : start + 2])
                for sequence, min_length in zip(sequences, min_lengths)
                for start in range(len(sequence) - max(min_length, 2) + 1)
            ]
        )
        self._lone_tokens = [
            token for s, n in zip(sequences, min_lengths) if n == 1 for token in s
        ]

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * (len(self._vocabulary) + 1) + second

    def scan(self, texts: pa.Array) -> list[tuple[int, list[_Span]]]:
        """Return the word count and licence spans of each text."""
        words = Words.of(texts, LETTER)
        matches = defaultdict(list)
        for text_index, start, tokens in self._stretches(words):
            for template_index, match in self._long_matches(tokens, start):
                matches[text_index, template_index].append(match)
        spans = [[] for _ in range(len(texts))]
        for (text_index, template_index), template_matches in matches.items():
            spans[text_index].extend(self._spans(template_index, template_matches))
        return list(
            zip(
                np.diff(words.offsets).tolist(),
                map(_suppress_overlapping_notices, spans),
            )
        )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, tokens) for each candidate run of in-vocabulary words.

        Out-of-vocabulary words would reset the automaton, so only these runs need to be scanned.
        """
        oov_token = len(self._vocabulary)
        tokens = pc.index_in(words.hashes(), pa.array(self._vocabulary)).fill_null(
            oov_token
        )
        tokens = np.insert(np.asarray(tokens, np.int64), words.offsets[1:], oov_token)
        text_starts = words.offsets + np.arange(len(words.offsets))
        oov_positions = np.flatnonzero(tokens == oov_token)
        known_positions = np.flatnonzero(tokens != oov_token)
        is_bigram_start = np.isin(
            self._pair(tokens[known_positions], tokens[known_positions + 1]),
            self._first_pairs,
        )
        candidate_starts = known_positions[
            is_bigram_start | np.isin(tokens[known_positions], self._lone_tokens)
        ]
        ends, first_indices = np.unique(
            oov_positions[np.searchsorted(oov_positions, candidate_starts)],
            return_index=True,
        )
        starts = candidate_starts[first_indices]
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        runs = np.column_stack(
            [text_indices, starts - text_starts[text_indices], starts, ends]
        )
        for text_index, word_offset, start, end in runs.tolist():
            yield text_index, word_offset, tokens[start:end].tolist()

    def _long_matches(
        self, tokens: list[int], start: int
    ) -> Iterable[tuple[int, _Match]]:
        """Return the maximal template matches that meet the minimum length."""
        matches_by_start = {}
        statistics = self._automaton.matching_statistics(tokens)
        for end, (length, state) in enumerate(statistics, start + 1):
            for (
                template_index,
                template_end,
                match_length,
            ) in self._automaton.occurrences(state, length):
                match = _Match(end, template_end, match_length)
                matches_by_start[
                    template_index, end - match_length, template_end - match_length
                ] = (template_index, match)
        return matches_by_start.values()

    def _spans(self, template_index: int, matches: list[_Match]) -> Iterator[_Span]:
        label, kind, _ = self._templates[template_index]
        for start, end, n_covered in _chain_matches(sorted(matches), self._max_gap):
            coverage = n_covered / self._lengths[template_index]
            if coverage >= self._min_coverage:
                yield _Span(label, kind, start, end, coverage)


def _chain_matches(matches: list[_Match], max_gap: int) -> list[tuple[int, int, int]]:
    """Given matches sorted by end, return (start, end, words covered) of the best chain to each."""
    chains = []
    for index, match in enumerate(matches):
        start = match.end - match.length
        n_covered = match.length
        for prev_index in reversed(range(index)):
            text_distance = match.end - matches[prev_index].end
            template_distance = match.template_end - matches[prev_index].template_end
            if text_distance > match.length + max_gap:
                break
            n_added = min(match.length, text_distance, template_distance)
            chain_start, _, chain_covered = chains[prev_index]
            can_extend = n_added > 0 and template_distance <= match.length + max_gap
            if can_extend and chain_covered + n_added > n_covered:
                start = chain_start
                n_covered = chain_covered + n_added
        chains.append((start, match.end, n_covered))
    return chains


def _suppress_overlapping_notices(spans: list[_Span]) -> list[_Span]:
    """Drop a notice if more than half of its words overlap notices with higher coverage."""
    selected_spans, covered_positions = [], set()
    for span in sorted(
        spans, key=lambda span: (-span.coverage, span.start - span.end, span)
    ):
        positions = range(span.start, span.end) if span.kind == "notice" else ()
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            selected_spans.append(span)
            covered_positions.update(positions)
    return sorted(selected_spans, key=lambda span: (span.start, span))
