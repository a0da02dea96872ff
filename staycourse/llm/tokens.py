"""Tokenization from a `tokenizers` file, cached so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staycourse.llm.word_cache import WordCache, from_buffers, to_buffers
from staycourse.session import broadcast_object

TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20

_WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION = '.,:;!?"#$%&()*+-/=@'
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"

# Tokenizer steps that never cross the boundary before a word or before its trailing punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SUPPORTED_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `TokenEncoder` so that executors do not need a copy of the tokenizer file."""
    return broadcast_object(spark, TokenEncoder(Path(path).read_text(encoding="utf-8")))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian uint32s."""
    byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TokenEncoder:
    """Encoder that matches the tokenizer's output on full texts, without adding special tokens.

    If the tokenizer handles words independently, texts are split into words and the ids of each
    word are kept in a cache of `cache_bytes` bytes. Otherwise, texts are encoded in full.
    """

    def __init__(
        self, tokenizer_json: str, cache_bytes: int = _WORD_CACHE_BYTES
    ) -> None:
        self._definition = tokenizer_json
        self._room = cache_bytes
        self._by_word = _tokenizes_words_independently(json.loads(tokenizer_json))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._room)

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, bool]:
        """A mask of word-boundary token ids, and whether they end words (True) or start them."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        is_boundary[list(vocabulary.values())] = [
            token.endswith(suffix) if suffix else token.startswith(_BYTE_LEVEL_SPACE)
            for token in vocabulary
        ]
        return is_boundary, bool(suffix)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each; return the ids and end offsets."""
        texts = texts.cast(pa.large_binary())
        if self._by_word:
            words, word_stops = _words(texts)
            data, offsets = to_buffers(self._cache.get(words, self._encode_words))
            stops = offsets[word_stops] // TOKEN_ID_DTYPE.itemsize
        else:
            data, offsets = to_buffers(self._encode_each(texts))
            stops = offsets[1:] // TOKEN_ID_DTYPE.itemsize
        return (
            np.insert(data.view(TOKEN_ID_DTYPE), stops, end_id),
            stops + np.arange(len(stops)) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_other = pc.invert(is_plain)
        for mask, encode in (
            (is_plain, self._encode_joined),
            (is_other, self._encode_each),
        ):
            selected = words.filter(mask)
            starts = range(0, len(selected), _WORDS_PER_CALL)
            if chunks := [
                encode(selected.slice(start, _WORDS_PER_CALL)) for start in starts
            ]:
                words = pc.replace_with_mask(words, mask, pa.concat_arrays(chunks))
        return words

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string, which halves the cost, then split at word boundaries."""
        joined = to_buffers(words)[0].tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids, (is_boundary, marks_word_end) = (
            np.array(encoding.ids, TOKEN_ID_DTYPE),
            self._word_edges,
        )
        boundaries = np.flatnonzero(is_boundary[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if marks_word_end
            else np.append(boundaries, len(ids))
        )
        return from_buffers(ids, offsets * TOKEN_ID_DTYPE.itemsize)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        decoded = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        ids = id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        return from_buffers(ids, id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize)


def _tokenizes_words_independently(config: dict) -> bool:
    def get_steps(stage: dict | None, name: str) -> list[dict]:
        return stage.get(name, [stage]) if stage else []

    def is_supported(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    normalisers = get_steps(config["normalizer"], "normalizers")
    return (
        any(
            is_supported(first, _SUPPORTED_PRE_TOKENIZERS)
            for first in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(is_supported(step, _SUPPORTED_NORMALISERS) for step in normalisers)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in config["added_tokens"]
        )
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words; return the words and the cumulative word count after each text.

    Splits occur before a space that follows non-whitespace, before punctuation that follows an
    ASCII letter, and on both sides of a newline that precedes an ASCII letter.
    """
    data, offsets = to_buffers(texts)
    previous, current = data[1:-1], data[2:]
    # No UTF-8 whitespace character has a leading byte in the range C3 to DF.
    follows_non_space = ((previous > 0x20) & (previous < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = reduce(
        np.logical_or, (current == byte for byte in _PUNCTUATION.encode())
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (follows_non_space & (current == ord(" "))) | (
        is_letter[1:-1] & is_punctuation
    )
    newlines = np.flatnonzero((data[:-1] == ord("\n")) & is_letter[1:])
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_buffers(data, word_offsets), np.searchsorted(word_offsets, offsets[1:])
