"""A generalised suffix automaton (Blumer et al., 1987) that indexes substrings of many texts."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises the substrings of the given sequences, with at most two states per token.

    Args:
        min_lengths: For each sequence, the minimum length in tokens of a reported match.
    """

    def __init__(
        self, sequences: Sequence[Sequence[Hashable]], min_lengths: Sequence[int]
    ):
        self._shortest = min_lengths
        self._moves: list[dict[Hashable, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        prefixes = []
        for seq_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_index, end))

        # For each state, map (sequence index, end position) to the length of the matching suffix.
        self._endings: list[dict[tuple[int, int], int]] = [{} for _ in self._moves]
        for state, seq_index, end in prefixes:
            while state > 0 and self._longest[state] >= min_lengths[seq_index]:
                self._endings[state][seq_index, end] = self._longest[state]
                state = self._suffix[state]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._endings[state] = (
                self._endings[self._suffix[state]] | self._endings[state]
            )

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._suffix[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def occurrences(self, state: int, length: int) -> list[tuple[int, int, int]]:
        """Return (sequence index, end, length) for each occurrence of a match or a suffix of it."""
        return [
            (seq_index, end, min(suffix_length, length))
            for (seq_index, end), suffix_length in self._endings[state].items()
            if length >= self._shortest[seq_index]
        ]

    def _add_state(
        self, max_length: int, transitions: dict[Hashable, int], suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._longest[state] + 1, {}, 0)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._suffix[state]
        if state >= 0:
            self._suffix[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state after `token`, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, dict(self._moves[target]), self._suffix[target])
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._suffix[state]
        return clone
