"""A word-level suffix automaton (Blumer et al., Theoretical Computer Science 40, 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Recognises every word-level substring of the passages in one reference shard.

    Passages are added in corpus order. Each state records the document id and word position where
    its substrings first end, so a duplicate can be distinguished from the first occurrence.
    """

    def __init__(self) -> None:
        self._edges: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ends = [(0, 0)]

    def add(self, words: Sequence[Hashable], doc_id: int, start: int) -> list[int]:
        """Add a passage and return the length of the longest prior match ending at each word."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        last, match_lengths = 0, []
        for position, word in enumerate(words, start):
            if word in edges[last]:
                last = self._exact_successor(last, word)
                match_lengths.append(lengths[last])
                continue
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            self._first_ends.append((doc_id, position))
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_successor(state, word)
            match_lengths.append(lengths[links[last]])
        return match_lengths

    def repeats(
        self, words: Sequence[Hashable], doc_id: int, start: int, window_size: int
    ) -> list[bool]:
        """Return whether each sliding window of a passage occurs earlier in the reference shard."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state, match_length, is_duplicate = 0, 0, []
        for position, word in enumerate(words, start):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < window_size:
                is_duplicate.append(False)
                continue
            match_length = window_size
            while lengths[links[state]] >= window_size:
                state = links[state]
            is_duplicate.append(self._first_ends[state] < (doc_id, position))
        return is_duplicate[window_size - 1 :]

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning if needed."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        self._first_ends.append(self._first_ends[target])
        links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone
