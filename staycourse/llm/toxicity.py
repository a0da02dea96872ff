"""Toxicity scoring from the compression gain of word windows under a toxic-text dictionary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import double, to_columns
from staycourse.llm.corpus import select_document_texts, split_batches_by_size
from staycourse.llm.dictionaries import DictionaryPair, pad_short_words, split_words
from staycourse.operators.frames import union_all
from staycourse.operators.matrices import matrix_to_list_array
from staycourse.session import broadcast_object, materialise

_WINDOW_WORDS = 4
_GAIN_BINS = range(9)
_BATCH_BYTES = 1 << 20
_STEPS_PER_UNIT = 10
_NEWTON_STEPS = 50


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    sample_rows: int = 4000,
) -> DataFrame:
    """Score the full text of each document, training on `labels` (`doc_id`, `toxic` as 0 or 1).

    The dictionaries are trained on at most `sample_rows` documents per class, and the calibration
    is fitted on all labelled documents. Returns `doc_id`, a `score` from 0 to 1, and `predicted`,
    which is 1 when the score is at least `threshold`. Null or empty text scores the same as any
    text with no evidence of toxicity. Null labels are ignored, conflicting labels resolve to toxic,
    and all scores are 0.5 if there are no labels. See `corpus` for how irregular rows are handled.
    """
    texts_df = select_document_texts(documents)
    labels_df = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = materialise(labels_df.join(texts_df, "doc_id", "left_semi"))
    sample_df = union_all(
        labels_df.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (0, 1)
    )
    dictionaries = DictionaryPair.train(texts_df.join(F.broadcast(sample_df), "doc_id"))
    histograms_df = materialise(compute_gain_histograms(texts_df, dictionaries))
    score_expr = Calibration.fit(histograms_df.join(labels_df, "doc_id")).score()
    scored_df = histograms_df.selectExpr("doc_id", f"{score_expr} AS score")
    return scored_df.selectExpr("*", f"int(score >= {double(threshold)}) AS predicted")


def compute_gain_histograms(
    texts_df: DataFrame, dictionaries: DictionaryPair
) -> DataFrame:
    """Count each text's four-word `windows` by compression gain, in bins of 0 to 8 or more bytes."""
    count_gains = partial(
        _count_gains, broadcast_object(texts_df.sparkSession, dictionaries)
    )
    binary_df = texts_df.selectExpr("doc_id", "binary(text) AS text")
    return binary_df.mapInArrow(count_gains, "doc_id bigint, windows array<bigint>")


@dataclass(frozen=True)
class Calibration:
    """Per-window `evidence` for each gain bin, and logistic regression `weights` for text totals."""

    evidence: tuple[float, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Calibration:
        """Fit on gain histograms with a `toxic` label, collecting only aggregates to the driver.

        The evidence for a gain is its log-likelihood ratio, so a window only contributes once it
        reaches the smallest gain that is more likely in toxic text.
        """
        labelled_df = materialise(labelled_df)
        window_counts = np.full((2, len(_GAIN_BINS)), 0.5)
        totals_df = labelled_df.groupBy("toxic").agg(
            *to_columns(*(f"sum(windows[{g}])" for g in _GAIN_BINS))
        )
        for label, *counts in totals_df.collect():
            window_counts[label] += counts
        log_p_non_toxic, log_p_toxic = np.log(
            window_counts / window_counts.sum(axis=1, keepdims=True)
        )
        evidence = tuple(
            np.maximum.accumulate([0, *(log_p_toxic - log_p_non_toxic)[1:]])
        )
        bin_exprs = (
            f"round({feature} * {_STEPS_PER_UNIT})" for feature in _features(evidence)
        )
        bins_df = labelled_df.groupBy(*to_columns(*bin_exprs)).agg(
            F.sum("toxic"), F.count("*")
        )
        table = np.array(sorted(bins_df.collect()), float).reshape(-1, 4)
        return cls(
            evidence,
            _fit_logistic_regression(
                table[:, :2] / _STEPS_PER_UNIT, table[:, 2], table[:, 3]
            ),
        )

    def score(self) -> str:
        """Return a SQL expression for the probability that a text is toxic, given its histogram."""
        terms = zip(self.weights, ["1", *_features(self.evidence)], strict=True)
        return f"1 / (1 + exp(-({' + '.join(f'{double(w)} * {term}' for w, term in terms)})))"


def _features(evidence: tuple[float, ...]) -> tuple[str, str]:
    """Build SQL for total evidence and evidence density, so text length does not bias the score."""
    total = " + ".join(
        f"{double(weight)} * windows[{gain}]" for gain, weight in enumerate(evidence)
    )
    num_windows = " + ".join(f"windows[{gain}]" for gain in _GAIN_BINS)
    return f"log1p({total})", f"log1p(100 * ({total}) / greatest({num_windows}, 1))"


def _fit_logistic_regression(
    features: np.ndarray, positives: np.ndarray, row_counts: np.ndarray
) -> tuple[float, ...]:
    """Fit the intercept and weights on grouped rows, using a standard normal prior."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (row_counts * probs * (1 - probs)) @ design + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, design.T @ (positives - row_counts * probs) - weights
        )
    return tuple(weights)


def _count_gains(
    dictionaries: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_histogram(text: bytes) -> np.ndarray:
        words = pad_short_words(split_words(text))
        gains = dictionaries.value.gains(map(b" ".join, batched(words, _WINDOW_WORDS)))
        return np.bincount(gains.clip(0, _GAIN_BINS[-1]), minlength=len(_GAIN_BINS))

    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        histograms = np.array(
            [compute_histogram(text) for text in batch["text"].to_pylist()]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "windows": matrix_to_list_array(histograms)}
        )
