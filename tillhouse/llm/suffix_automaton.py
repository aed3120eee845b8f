"""A word-level suffix automaton (Blumer et al., 1985) that tracks each substring's first end position."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Recognises every substring of the added passages, using at most two states per word.

    A word's position is an integer that orders it within the corpus. Passages must be added in that order.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [0]
        self._last = 0

    def add(self, words: Iterable[Hashable], start: int) -> None:
        """Add a passage whose first word is at position ``start``."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        first_end = self._first_end
        last = self._last
        # None is a sentinel that never occurs in text, so matches cannot cross passage boundaries.
        for position, word in enumerate([*words, None], start):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            first_end.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_link[state]
            if state < 0:
                continue
            if max_length[target] == max_length[state] + 1:
                suffix_link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            first_end.append(first_end[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_link[state]
        self._last = last

    def matching_statistics(
        self, words: Iterable[Hashable], start: int
    ) -> Iterator[int]:
        """For each word, yield the length of the longest substring that ends there and also at an earlier position."""
        transitions = self._moves
        suffix_link = self._link
        max_length = self._longest
        first_end = self._first_end
        state = length = 0
        for position, word in enumerate(words, start):
            while True:
                target = transitions[state].get(word)
                if target and first_end[target] < position:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                length = max_length[state]
            yield length

    def maximal_matches(
        self, words: Iterable[Hashable], start: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield index ranges in ``words`` for maximal substrings of at least ``min_length`` words that occur earlier."""
        previous_length = 0
        for index, length in enumerate([*self.matching_statistics(words, start), 0]):
            if length <= previous_length >= min_length:
                yield index - previous_length, index
            previous_length = length
