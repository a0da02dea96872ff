"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VALUES_PER_STEP = 1 << 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long vectors as a matrix of doubles."""
    widths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(widths) != 1:
        raise ValueError(f"vectors must have the same number of values, not {widths}")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), widths[0])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def weighted_segment_sum(
    matrix: np.ndarray,
    picked: np.ndarray,
    factors: np.ndarray,
    lengths: np.ndarray,
    onto: np.ndarray | None = None,
) -> np.ndarray:
    """For consecutive runs of the given lengths, the sum of the picked rows times their factors.

    A few runs advance by one term at a time, so little is held besides the sums. Earlier sums
    given as `onto` are continued in place.
    """
    sums = np.zeros((len(lengths), matrix.shape[1])) if onto is None else onto
    starts = np.cumsum(lengths) - lengths
    together = max(1, _MAX_VALUES_PER_STEP // max(1, matrix.shape[1]))
    for step in range(lengths.max(initial=0)):
        unfinished = np.flatnonzero(lengths > step)
        for runs in np.split(unfinished, range(together, len(unfinished), together)):
            terms = starts[runs] + step
            sums[runs] += factors[terms, None] * matrix[picked[terms]]
    return sums


def squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    """The squared Euclidean length of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row divided by its length; a zero row stays zero."""
    lengths = np.sqrt(squared_row_norms(matrix))
    return matrix / np.where(lengths > 0, lengths, 1.0)[:, None]
