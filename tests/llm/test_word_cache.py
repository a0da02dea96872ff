"""Tests for the word cache, which avoids re-tokenizing repeated words."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm.word_cache import WordCache


def reverse_with_cache(
    cache: WordCache, words: list[bytes], misses: list[bytes]
) -> list[bytes]:
    def reverse(uncached: pa.Array) -> pa.Array:
        misses.extend(uncached.to_pylist())
        return pa.array(
            [word[::-1] for word in uncached.to_pylist()], pa.large_binary()
        )

    return cache.get(pa.array(words, pa.large_binary()), reverse).to_pylist()


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=20))), st.sampled_from([0, 100, 1 << 20]))
def test_returns_correct_values_at_any_capacity(batches, capacity):
    cache = WordCache(capacity)
    for words in batches * 2:
        assert reverse_with_cache(cache, words, []) == [word[::-1] for word in words]


def test_computes_each_word_once():
    cache, misses = WordCache(1 << 20), []
    reverse_with_cache(cache, [b"one", b"two", b"one"], misses)
    reverse_with_cache(cache, [b"two", b"three"], misses)
    assert misses == [b"one", b"two", b"three"]


def test_returns_correct_values_on_hash_collision():
    cache = WordCache(1 << 20)
    words = [b"same head %d same tail" % i for i in range(3)]
    for _ in range(2):
        assert reverse_with_cache(cache, words, []) == [word[::-1] for word in words]
