"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import bigint_array_literal
from staycourse.llm.components import connected_components
from staycourse.llm.corpus import select_document_texts
from staycourse.session import materialise

_FINGERPRINT_BITS = 64


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` (signed 64-bit) and `component_id`, the smallest id in the group.
    Null and empty texts have fingerprint zero and are matched like any other. Fingerprints are
    deduplicated before the search, so a large group of exact duplicates costs the same as one
    document. See `corpus` for how invalid rows are handled.
    """
    fingerprints_df = materialise(compute_fingerprints(documents, shingle_words))
    nodes_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(find_close_pairs(nodes_df, max_distance))
    members_df = materialise(
        nodes_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids_df = materialise(
        members_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    assignments_df = members_df.join(component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints_df.join(assignments_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Compute each document's `fingerprint`, the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    repeated shingle is counted. A text shorter than `shingle_words` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words, seed) for text in texts), pa.int64()
        )

    text_bytes = F.col("text").cast("binary")
    return select_document_texts(documents).select(
        "doc_id", simhash_udf(text_bytes).alias("fingerprint")
    )


def find_close_pairs(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all distinct fingerprints within `max_distance`.

    Each fingerprint emits all variants within half the distance, rounded up, so every close pair
    shares a midpoint variant. The number of fingerprints per variant is bounded by the size of one
    Hamming ball. Each is paired only with the fingerprint nearest to the variant, which is within
    `max_distance` of both ends of any such pair.
    """
    if max_distance < 0:
        raise ValueError("the distance cannot be negative")
    masks_expr = bigint_array_literal(_hamming_ball_masks((max_distance + 1) // 2))
    variants_df = nodes_df.selectExpr(
        "fingerprint", f"explode({masks_expr}) AS flip"
    ).selectExpr("fingerprint ^ flip AS variant", "flip")
    nearest_mask_expr = (
        "first(flip) OVER (PARTITION BY variant ORDER BY bit_count(flip), flip)"
    )
    candidates_df = variants_df.selectExpr(
        "variant ^ flip AS own", f"variant ^ {nearest_mask_expr} AS hub"
    )
    verified_df = candidates_df.filter(
        f"bit_count(own ^ hub) BETWEEN 1 AND {max_distance}"
    )
    return verified_df.selectExpr(
        "least(own, hub) AS a", "greatest(own, hub) AS b"
    ).distinct()


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most `radius` bits set."""
    bits = [1 << position for position in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << (_FINGERPRINT_BITS - 1))
    ]
    return [
        sum(set_bits)
        for bit_count in range(radius + 1)
        for set_bits in combinations(bits, bit_count)
    ]


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
