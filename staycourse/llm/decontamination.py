"""Detection of benchmark passages in training text, tolerating some word substitutions.

A spaced seed hashes the tokens at the `#` positions of a mask and ignores those at `-` positions,
so it still matches when the ignored tokens differ (Ma, Tromp and Li, Bioinformatics 18, 2002).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import to_columns, text
from staycourse.llm.corpus import select_document_texts
from staycourse.llm.spans import (
    EMPTY_SPANS_EXPR,
    total_span_length,
    merge_spans,
    merge_ranges_expr,
    positions,
)
from staycourse.operators.lookup import LookupTable
from staycourse.session import materialise

# Kana and Han characters, which are written without spaces between words.
_CJK_RANGES = "ぁ-ゖァ-ヺ㐀-䶿一-鿿"
_TOKEN_PATTERN = text(
    rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"
)
_TOKEN_HASHES_EXPR = f"transform(regexp_extract_all(lower(text), {_TOKEN_PATTERN}, 0), token -> xxhash64(token))"
_TOKENS_PER_SUBSTITUTION = 3


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches.

    An item shorter than the window must match in full, and is allowed one fewer substitution for
    every three tokens it falls short, rounded up. Items shorter than every mask could match by
    chance and are never reported. Raises `ValueError` if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-###", "##--###-##", "###-#--#-##")

    def __post_init__(self) -> None:
        for length in range(min(self.window, *map(len, self.masks)), self.window + 1):
            for mismatches in combinations(range(length), self.allowed(length)):
                if not any(
                    _mask_avoids_substitutions(mask, mismatches, length)
                    for mask in self.masks
                ):
                    raise ValueError(
                        f"no mask hits {length} tokens that differ at {mismatches}"
                    )

    def allowed(self, length: int) -> int:
        """Return the maximum number of substitutions in an overlap of `length` tokens."""
        return max(
            0, self.substitutions + (length - self.window) // _TOKENS_PER_SUBSTITUTION
        )


def _mask_avoids_substitutions(
    mask: str, mismatches: tuple[int, ...], length: int
) -> bool:
    return any(
        all(shift + offset not in mismatches for offset in _get_mask_positions(mask))
        for shift in range(length - len(mask) + 1)
    )


def _get_mask_positions(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Flag documents that overlap a benchmark item (`item_id`, `text`).

    Tokens are lower-cased runs of letters and digits, or single Han or kana characters. Returns
    `doc_id`, `contaminated`, the sorted `item_ids`, `n_overlap_tokens` and the token `spans`. Null
    and empty texts never match. An item with a null id still flags documents but is not listed in
    `item_ids`, and duplicate items count once. See `corpus` for null and duplicate id handling.
    """
    texts = select_document_texts(documents)
    overlaps = merge_spans(
        find_overlaps(texts, benchmark, rule),
        "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids",
    )
    return (
        texts.select("doc_id")
        .join(overlaps, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "spans IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({total_span_length('spans')}, 0) AS n_overlap_tokens",
            f"coalesce(spans, {EMPTY_SPANS_EXPR}) AS spans",
        )
    )


def find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return verified overlaps as `doc_id`, `item_ids` and the token range [`start`, `stop`)."""
    rule = rule or OverlapRule()
    items = materialise(
        benchmark.filter("text IS NOT NULL")
        .selectExpr("item_id", f"{_TOKEN_HASHES_EXPR} AS tokens")
        .groupBy("tokens")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .selectExpr("xxhash64(tokens) AS item", "item_ids", "tokens")
    )
    postings = _generate_seeds(items, "item", rule).withColumnRenamed(
        "position", "item_position"
    )
    tokenised = texts.selectExpr("doc_id", f"{_TOKEN_HASHES_EXPR} AS tokens")
    hits = LookupTable(materialise(postings), "seed").join(
        _generate_seeds(tokenised, "doc_id", rule)
    )
    return _verify_alignments(
        LookupTable(items, "item").join(
            _extract_candidate_passages(hits, texts, rule.window)
        ),
        rule,
    )


def _generate_seeds(tokenised: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """Compute a `seed` hash for each mask at every `position` where the mask fits."""

    def build_seed_expr(mask_id: int, mask: str) -> str:
        token_args = ", ".join(
            f"tokens[position + {i}]" for i in _get_mask_positions(mask)
        )
        return f"IF(position + {len(mask)} <= size(tokens), xxhash64({mask_id}, {token_args}), NULL)"

    seeds = ", ".join(
        build_seed_expr(mask_id, mask) for mask_id, mask in enumerate(rule.masks)
    )
    exploded = tokenised.selectExpr(
        key, "tokens", f"explode({positions('size(tokens)')}) position"
    )
    return exploded.selectExpr(
        key, "position", f"explode(array({seeds})) AS seed"
    ).dropna()


def _extract_candidate_passages(
    hits: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Extract the `passage` of tokens around the seed hits of each document-item alignment.

    The passage starts at document token `first + shift`, which aligns with item token `first`.
    """
    alignments = hits.groupBy(
        "doc_id", "item", F.expr("position - item_position AS shift")
    ).agg(
        *to_columns("min(item_position) AS first_hit", "max(item_position) AS last_hit")
    )
    bounds_expr = f"""named_struct(
        'item', item, 'shift', shift,
        'first', greatest(first_hit - {window}, 0, -shift), 'stop', last_hit + {window})"""
    per_doc = alignments.groupBy("doc_id").agg(
        F.expr(f"collect_list({bounds_expr}) AS alignments")
    )
    passage_expr = """named_struct(
        'item', a.item, 'shift', a.shift, 'first', a.first,
        'passage', slice(tokens, a.first + a.shift + 1, least(a.stop - a.first, size(tokens))))"""
    return (
        texts.join(per_doc, "doc_id")
        .selectExpr("doc_id", "alignments", f"{_TOKEN_HASHES_EXPR} AS tokens")
        .selectExpr("doc_id", f"inline(transform(alignments, a -> {passage_expr}))")
    )


def _verify_alignments(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    limits = ", ".join(str(rule.allowed(length)) for length in range(rule.window + 1))
    aligned_positions = positions("least(size(passage), size(tokens) - first)")
    compared = candidates.selectExpr(
        "doc_id",
        "item_ids",
        "first + shift AS origin",
        f"least({rule.window}, size(tokens)) AS width",
        f"transform({aligned_positions}, i -> passage[i] = tokens[first + i]) AS same",
    )
    is_match = (
        f"size(array_remove(slice(same, i + 1, width), true)) <= array({limits})[width]"
    )
    match_offsets = f"filter({positions('(size(same) - width + 1)')}, i -> {is_match})"
    return (
        compared.selectExpr(
            "*", f"transform({match_offsets}, i -> origin + i) AS starts"
        )
        .selectExpr("*", "transform(starts, start -> start + width) AS stops")
        .selectExpr(
            "doc_id", "item_ids", f"inline({merge_ranges_expr('starts', 'stops')})"
        )
    )
