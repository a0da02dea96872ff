"""Re-Pair compression of one shard of token ids (Larsson and Moffat, Proc. IEEE 88, 2000)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MIN_PAIR_COUNT = 3
_MIN_SAVING_RATIO = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the rules that expand it.

    Symbols below `terminals` are token ids. Nonterminal `terminals + i` stands for `left[i]`
    followed by `right[i]`, and expands to `lengths[i]` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, symbols: np.ndarray | None = None) -> np.ndarray:
        """Expand `symbols` into token ids. Defaults to the whole sequence."""
        symbols = self.sequence if symbols is None else symbols
        sizes = self._sizes[symbols]
        offsets = np.cumsum(sizes) - sizes
        token_ids = np.empty(sizes.sum(), np.uint32)
        token_ids[offsets] = symbols
        while len(nonterminals := np.flatnonzero(symbols >= self.terminals)):
            rules = symbols[nonterminals] - np.intp(self.terminals)
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + self._sizes[left]])
            token_ids[offsets] = symbols
        return token_ids

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [`start`, `stop`), expanding only the symbols that cover them."""
        start_idx = np.searchsorted(self._bounds, start, side="right") - 1
        stop_idx = np.searchsorted(self._bounds, stop)
        offset = self._bounds[start_idx]
        return self.expand(self.sequence[start_idx:stop_idx])[
            start - offset : stop - offset
        ]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self._sizes[self.sequence]))


def compress_re_pair(token_ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs with new symbols until a pass saves less than 1%.

    Each pass replaces every pair occurrence that is more frequent than the two pairs overlapping
    it, since replacing in descending frequency order would reach that occurrence first. A rule
    costs two symbols, so it is only created if at least three occurrences use it. Replacement never
    makes the pair across a boundary more frequent, so infrequent boundaries are not recounted.
    """
    sequence = token_ids.astype(np.uint32)
    terminals = int(sequence.max(initial=0)) + 1
    left = sequence[:0]
    right = sequence[:0]
    sizes = np.ones(terminals, np.uint32)
    is_pair_end = np.ones(len(sequence), bool)
    while len(sequence) > _MIN_PAIR_COUNT:
        positions, counts, is_pair_end = _select_pairs_to_replace(
            sequence, np.flatnonzero(is_pair_end[1:]), len(sizes)
        )
        last_positions = positions[np.cumsum(counts) - 1]
        new_left = sequence[last_positions]
        new_right = sequence[last_positions + 1]
        sequence[positions] = np.repeat(
            np.arange(len(counts), dtype=np.uint32) + len(sizes), counts
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence[keep_indices]
        is_pair_end = is_pair_end[keep_indices]
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        sizes = np.append(sizes, sizes[new_left] + sizes[new_right])
        if len(positions) <= _MIN_SAVING_RATIO * len(sequence):
            break
    return Grammar(terminals, left, right, sizes[terminals:], sequence)


def _select_pairs_to_replace(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Select non-overlapping pair occurrences to replace from the candidate `positions`.

    Returns the selected positions grouped by pair, the occurrence count of each pair, and a mask of
    the symbols that end a frequent pair.
    """
    positions, counts = _find_frequent_pairs(
        *_sort_pairs(sequence, positions, n_symbols)
    )
    # Rank pairs by frequency with no ties, so at most one of two overlapping pairs is selected.
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    ranks = np.repeat(ranks, counts)
    padded = np.zeros(len(sequence) + 1, np.int32)
    rank_at = padded[1:-1]
    rank_at[positions] = ranks
    is_selected = (rank_at >= padded[:-2]) & (rank_at >= padded[2:])
    # In a run of one symbol, adjacent pairs are identical; break the tie towards even positions.
    is_selected[1::2] &= (rank_at[1::2] != padded[1:-2:2]) & (
        rank_at[1::2] != padded[3::2]
    )
    selected = np.flatnonzero(is_selected[positions])
    return *_find_frequent_pairs(positions[selected], ranks[selected]), padded[:-1] > 0


def _sort_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Encode the pair at each position, and return the positions and codes sorted by code."""
    codes = sequence[positions].astype(np.uint64)
    codes *= n_symbols
    codes += sequence[1:][positions]
    position_bits = len(sequence).bit_length()
    if (n_symbols**2).bit_length() + position_bits > 64:
        order = np.argsort(codes, kind="stable")
        return positions[order], codes[order]
    # Packing the position into the low bits and sorting is several times faster than argsort.
    codes <<= position_bits
    codes |= positions.view(np.uint64)
    codes.sort()
    positions = (codes & ((1 << position_bits) - 1)).view(np.int64)
    codes >>= position_bits
    return positions, codes


def _find_frequent_pairs(
    positions: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in runs of at least `_MIN_PAIR_COUNT` equal codes, and run lengths."""
    is_repeat_start = codes[_MIN_PAIR_COUNT - 1 :] == codes[: 1 - _MIN_PAIR_COUNT]
    is_frequent = np.zeros(len(codes), bool)
    for offset in range(_MIN_PAIR_COUNT):
        is_frequent[offset : offset + len(is_repeat_start)] |= is_repeat_start
    frequent_indices = np.flatnonzero(is_frequent)
    codes = codes[frequent_indices]
    run_stops = np.flatnonzero(np.append(codes[1:] != codes[:-1], len(codes) > 0)) + 1
    return positions[frequent_indices], np.diff(run_stops, prepend=0)
