"""Configuration LP solver for bin packing with a small number of distinct item sizes."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 200


def solve_bin_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, bin count) pairs, where a configuration is an item count per size.

    Solves the linear programme that minimises the number of bins by column generation (Gilmore and
    Gomory, Operations Research 9, 1961). The solution has no more configurations than there are
    sizes. Bin counts are rounded down, leaving less than one bin of items unpacked for each
    configuration.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    candidates = basis.copy()
    # Perturb the counts slightly, because equal counts would make most pivots degenerate.
    bins = inverse @ (counts + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        if (values := _matvec(candidates, dual_prices)).max() <= 1 + _TOLERANCE:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
            if (values := _matvec(candidates, dual_prices)).max() <= 1 + _TOLERANCE:
                break
        entering = candidates[values.argmax()]
        direction = _matvec(inverse, entering)
        ratios = np.where(
            direction > _TOLERANCE, bins / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bins -= direction * ratios[leaving]
        basis[leaving], inverse[leaving], bins[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    solution, remaining = [], counts.astype(np.int64)
    for config, lp_bins in zip(
        basis.astype(np.int64), inverse @ counts + _TOLERANCE, strict=True
    ):
        if (
            n_bins := min(
                int(lp_bins), (remaining[config > 0] // config[config > 0]).min()
            )
        ) > 0:
            remaining -= n_bins * config
            solution.append((config, int(n_bins)))
    return solution


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector on one thread, avoiding BLAS thread contention under load."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-value configuration containing it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity + 1 - sizes.min(), sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = values.max(axis=1, initial=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configs = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active]]
        configs[active, items] += 1
        capacities[active] -= sizes[items]
    return configs
