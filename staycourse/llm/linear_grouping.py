"""Bin packing plans computed from a length histogram by linear grouping.

Follows Fernandez de la Vega and Lueker (Combinatorica 1, 1981). Sequences with the same layout are
run-length encoded, so the plan size depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from staycourse.llm.configurations import solve_bin_configurations


class Placement(NamedTuple):
    """Assigns the pieces of one `length` with ranks in [`first_rank`, `stop_rank`) to sequences.

    The pieces fill consecutive sequences from `first_sequence`, with `per_sequence` pieces in each,
    starting at `first_offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 512,
    small_share: float = 1 / 3,
) -> list[Placement]:
    """Pack pieces, given as counts by length, into a near-minimal number of sequences.

    Pieces longer than `small_share` of `capacity` are sorted, split into `groups` of equal
    cardinality and rounded up to the maximum length in their group. The configuration LP is solved
    for the rounded sizes, and the actual lengths are substituted back. Small pieces, and the few
    left over from rounding down the bin counts, are then packed with best-fit decreasing.
    """
    plan = _PackingPlan(capacity)
    large = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    if large:
        size_groups = _split_into_equal_groups(large, groups)
        sizes = np.array(list(size_groups))
        counts = np.array(
            [sum(count for _, count in group) for group in size_groups.values()]
        )
        for config, n_bins in solve_bin_configurations(sizes, counts, capacity):
            slots = [
                _pop_pieces(size_groups[size], n_bins)
                for size in np.repeat(sizes, config)
            ]
            _fill_configuration_slots(plan, slots)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


class _PackingPlan:
    """Tracks placements and sorted runs of sequences as (free space, first sequence, count)."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._runs: list[tuple[int, int, int]] = []
        self._sequences = 0

    def open(self, lengths: Sequence[int], count: int) -> None:
        """Open `count` new sequences, each holding one piece per entry in `lengths`."""
        free_space = self.capacity
        for length in lengths:
            free_space = self._place(length, 1, free_space, self._sequences, count)
        insort(self._runs, (free_space, self._sequences, count))
        self._sequences += count

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the fullest sequence it fits in, opening new sequences as needed."""
        while n_pieces:
            best_idx = bisect_left(self._runs, (length,))
            if best_idx == len(self._runs):
                self.open([], -(-n_pieces // (self.capacity // length)))
            free_space, start, count = self._runs.pop(best_idx)
            per_sequence = min(free_space // length, n_pieces)
            n_used = min(count, n_pieces // per_sequence)
            insort(
                self._runs,
                (
                    self._place(length, per_sequence, free_space, start, n_used),
                    start,
                    n_used,
                ),
            )
            if n_used < count:
                insort(self._runs, (free_space, start + n_used, count - n_used))
            n_pieces -= n_used * per_sequence

    def _place(
        self, length: int, per_sequence: int, free_space: int, start: int, count: int
    ) -> int:
        rank = self.placed[length]
        self.placed[length] += per_sequence * count
        offset = self.capacity - free_space
        self.placements.append(
            Placement(length, rank, self.placed[length], start, per_sequence, offset)
        )
        return free_space - per_sequence * length


def _split_into_equal_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Return each group's (length, count) pairs, keyed by its maximum length.

    Groups with the same maximum length are merged.
    """
    remaining = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // groups)
    size_groups: dict[int, deque[tuple[int, int]]] = {}
    while remaining:
        size_groups.setdefault(remaining[0][0], deque()).extend(
            _pop_pieces(remaining, cardinality)
        )
    return size_groups


def _pop_pieces(queue: deque[tuple[int, int]], limit: int) -> deque[tuple[int, int]]:
    """Pop up to `limit` pieces from the front of a queue of (length, count) pairs."""
    popped: deque[tuple[int, int]] = deque()
    while queue and limit:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= popped[-1][1]
    return popped


def _fill_configuration_slots(
    plan: _PackingPlan, slots: list[deque[tuple[int, int]]]
) -> None:
    """Open the sequences for one configuration, filling each slot with actual piece lengths."""
    while slots[0]:
        count = min(slot[0][1] for slot in slots)
        plan.open([_pop_pieces(slot, count)[0][0] for slot in slots], count)
