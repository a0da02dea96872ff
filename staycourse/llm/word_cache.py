"""A cache with byte string keys and values, and vectorised lookups over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLOT_BITS = 22
_WORD_BATCH_SIZE = 1 << 16
# Odd multiplier constants from SplitMix64.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordCache:
    """Direct-mapped cache of one value per word, cleared when it exceeds `max_bytes`.

    Each word hashes to a single slot and is compared in full with the word stored there, so a
    hash collision causes a recomputation but never returns a wrong value.
    """

    def __init__(self, max_bytes: int) -> None:
        self._room = max_bytes
        self._clear()

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the value for each word, calling `compute` on the deduplicated cache misses."""
        chunks = (
            words.slice(i, _WORD_BATCH_SIZE)
            for i in range(0, len(words) or 1, _WORD_BATCH_SIZE)
        )
        return pa.concat_arrays([self._get(chunk, compute) for chunk in chunks])

    def _get(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._room:
            self._clear()
        indices = self._entries[_hash_to_slots(words)]
        is_mismatch = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        misses = np.flatnonzero(is_mismatch | (indices == 0))
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            next_index = len(self._words)
            self._values.extend(compute(new_words.dictionary))
            self._words.extend(new_words.dictionary)
            self._entries[_hash_to_slots(new_words.dictionary)] = np.arange(
                next_index, len(self._words)
            )
            indices[misses] = next_index + new_words.indices.to_numpy()
        return self._values.take(indices)

    def _clear(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._values = _GrowableBinaryArray(), _GrowableBinaryArray()


class _GrowableBinaryArray:
    """Append-only array of byte strings. Index 0 is an empty sentinel that unused slots point to."""

    def __init__(self) -> None:
        self._content = bytearray()
        self._offsets = bytearray(16)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_buffers(values)
        self._offsets += (offsets[1:] + len(self._content)).tobytes()
        self._content += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_buffers(self._content, np.frombuffer(self._offsets, np.int64)).take(
            indices
        )


def to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray | bytearray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from a data buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a slot using its length and its first and last eight bytes."""
    data, offsets = to_buffers(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    lengths = np.diff(offsets)
    capped_lengths = np.minimum(lengths, 8)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)[
        capped_lengths
    ]
    hashes = (uint64_windows[offsets[:-1]] & masks) * _HASH_MULTIPLIERS[
        0
    ] + lengths.view(np.uint64)
    hashes += (
        uint64_windows[offsets[1:] - capped_lengths] & masks
    ) * _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 32
    return (hashes * _HASH_MULTIPLIERS[2] >> 64 - _SLOT_BITS).view(np.int64)
