"""A pair of zstandard dictionaries, trained to compress toxic and non-toxic text differently.

Toxic text consists mostly of non-toxic words, so zstandard's built-in trainer, which picks the most
frequent segments, produces two dictionaries that differ mainly by chance. This module instead picks
segments that discriminate between the two classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from staycourse.functions.sql import double, to_columns
from staycourse.llm.corpus import split_batches_by_size
from staycourse.session import materialise, spread

_ASCII_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_MIN_MATCH_BYTES = 6
_STEM_BYTES = (6, 7, 8)
_MAX_WORD_BYTES = 64
_SKETCH, _SHARED_BY_COPIES = 8, 3
_MIN_DOCUMENTS, _MIN_ODDS = 3, 30
_MAX_NON_TOXIC_CANDIDATES = 100_000
_BATCH_BYTES = 1 << 20
_DOCUMENT_FEATURES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("toxic", pa.int32()),
        ("words", pa.list_(pa.binary())),
        ("sketch", pa.list_(pa.int64())),
    ]
)

# A run of zeros always compresses. Without it, zstandard would store short windows uncompressed.
_FILLER = bytes(24)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lower-case words, dropping ASCII punctuation."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_ASCII_TO_SPACE)
        .split()
    )


def pad_short_words(words: Iterable[bytes]) -> list[bytes]:
    """Pad short words to the minimum match length, counting a space on either side."""
    return [word.ljust(_MIN_MATCH_BYTES - 2, b"_") for word in words]


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the non-toxic (`ordinary`) and `toxic` compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, sample: DataFrame, words: int = 6000) -> DictionaryPair:
        """Train on `doc_id`, `text` and `toxic`, selecting at most `words` words per class.

        Toxic words are those whose stems are strongly over-represented in toxic text. Non-toxic
        words are the most frequent ones that share a byte n-gram with a toxic word. They are also
        prepended to the toxic dictionary, so a non-toxic window compresses equally under both.
        """
        doc_freqs = materialise(_compute_document_frequencies(sample))
        toxic_freqs = materialise(_filter_by_toxic_stems(doc_freqs))
        toxic_words = _get_most_common_words(toxic_freqs, "toxic", words)
        toxic_ngrams = {
            ngram for word in toxic_words for ngram in _iter_byte_ngrams(word)
        }
        non_toxic_freqs = doc_freqs.join(toxic_freqs, "word", "left_anti")
        candidates = _get_most_common_words(
            non_toxic_freqs, "ordinary", _MAX_NON_TOXIC_CANDIDATES
        )
        similar_words = [
            w for w in candidates if not toxic_ngrams.isdisjoint(_iter_byte_ngrams(w))
        ][:words]
        # Put frequent words last: matches nearer the end of a dictionary take fewer bits to encode.
        non_toxic_content = b"".join([b"\1" * 8, *reversed(similar_words)])
        return cls(
            non_toxic_content, non_toxic_content + b"".join(reversed(toxic_words))
        )

    def gains(self, windows: Iterable[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        padded = [b" %b %b" % (window, _FILLER) for window in windows]
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, padded)), np.int64)
            for compressor in self._compressors
        )
        return non_toxic_sizes - toxic_sizes

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_build_compressor(self.ordinary), _build_compressor(self.toxic)]

    def __reduce__(self) -> tuple:
        return type(self), (self.ordinary, self.toxic)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH_BYTES,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    # Pad the content because the match finder never indexes the last eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `ordinary` documents containing each `word` (wrapped in spaces).

    Near-duplicates count once. Otherwise every rare word in a heavily duplicated toxic document
    would appear toxic.
    """
    texts = spread(sample, "doc_id").selectExpr(
        "doc_id", "toxic", "binary(text) AS text"
    )
    features = materialise(
        texts.mapInArrow(
            _extract_document_features, from_arrow_schema(_DOCUMENT_FEATURES_SCHEMA)
        )
    )
    near_duplicates = (
        features.selectExpr("doc_id", "toxic", "explode(sketch) AS shingle")
        .selectExpr(
            "doc_id", "doc_id > min(doc_id) OVER (PARTITION BY toxic, shingle) AS seen"
        )
        .groupBy("doc_id")
        .agg(F.count_if("seen").alias("shared"))
        .where(f"shared >= {_SHARED_BY_COPIES}")
    )
    return (
        features.join(near_duplicates, "doc_id", "left_anti")
        .selectExpr("toxic", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *to_columns(
                "count_if(toxic = 1) AS toxic", "count_if(toxic = 0) AS ordinary"
            )
        )
    )


def _extract_document_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        doc_words = [split_words(text) for text in batch["text"].to_pylist()]
        padded = (pad_short_words(set(words)) for words in doc_words)
        distinct_words = [
            [b" %b " % w for w in ws if len(w) <= _MAX_WORD_BYTES] for ws in padded
        ]
        columns = [
            batch["doc_id"],
            batch["toxic"],
            distinct_words,
            list(map(_compute_minhash_sketch, doc_words)),
        ]
        yield pa.record_batch(columns, schema=_DOCUMENT_FEATURES_SCHEMA)


def _compute_minhash_sketch(words: Sequence[bytes]) -> list[int]:
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(5)), strict=False)
    )
    return [
        digest >> 1
        for digest in nsmallest(_SKETCH, set(map(xxh3_64_intdigest, shingles)))
    ]


def _filter_by_toxic_stems(doc_freqs: DataFrame) -> DataFrame:
    """Keep words whose full form or prefix is significantly over-represented in toxic text.

    Uses a log-likelihood ratio test whose threshold grows with the number of stems tested, to
    correct for multiple comparisons.
    """
    class_totals = doc_freqs.selectExpr(
        "nvl(sum(toxic), 0) + 1", "nvl(sum(ordinary), 0) + 1"
    )
    toxic_total, non_toxic_total = class_totals.first()
    prior = double(toxic_total / (toxic_total + non_toxic_total))
    prefixes = ", ".join(f"substr(word, 1, {size})" for size in _STEM_BYTES)
    stemmed = doc_freqs.selectExpr(
        "*", f"explode(array_distinct(array(word, {prefixes}))) AS stem"
    )
    stem_freqs = stemmed.groupBy("stem").agg(
        *to_columns("sum(toxic) AS a", "sum(ordinary) AS b")
    )
    candidates = materialise(stem_freqs.where(f"a >= {_MIN_DOCUMENTS}"))
    llr_expr = f"a * ln(a / (a + b) / {prior}) + b * coalesce(ln(b / (a + b) / (1 - {prior})), 0)"
    toxic_stems = candidates.where(f"a * (1 - {prior}) >= {_MIN_ODDS} * b * {prior}")
    toxic_stems = toxic_stems.where(f"{llr_expr} >= ln({candidates.count() + 1}) - 1")
    return stemmed.join(toxic_stems, "stem", "left_semi").drop("stem").distinct()


def _get_most_common_words(
    doc_freqs: DataFrame, count_col: str, limit: int
) -> list[bytes]:
    top_words = (
        doc_freqs.where(f"{count_col} > 0")
        .orderBy(F.desc(count_col), "word")
        .limit(limit)
    )
    return top_words.select("word").toArrow()["word"].to_pylist()


def _iter_byte_ngrams(word: bytes) -> Iterator[bytes]:
    size = _MIN_MATCH_BYTES - 1
    return (word[start : start + size] for start in range(len(word) - size + 1))
