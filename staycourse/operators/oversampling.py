"""Synthetic minority oversampling (SMOTE; Chawla et al., JAIR 16, 2002)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from staycourse.functions.draws import random_int_below, random_uniform
from staycourse.operators.neighbours import nearest_others
from staycourse.operators.ranking import with_shuffled_index


class ClassCounts(NamedTuple):
    """The number of rows with label 0 and with label 1."""

    negatives: int
    positives: int

    @property
    def minority_label(self) -> int:
        """The label with fewer rows; 1 on a tie."""
        return 0 if self.negatives < self.positives else 1

    @property
    def shortfall(self) -> int:
        """The number of synthetic rows needed to balance the classes; 0 if either has under two rows."""
        return max(self) - min(self) if min(self) >= 2 else 0


def count_classes(df: DataFrame) -> ClassCounts:
    """Count the rows for each `label`."""
    return ClassCounts(
        *df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def find_minority_neighbours(
    df: DataFrame, key_mapping: Mapping[str, str], k: int = 5, approximate: bool = False
) -> DataFrame:
    """Return each minority row's `k` nearest minority neighbours, excluding itself, with `distance`.

    `df` must have `label` and `vector` columns. `key_mapping` maps each key column to the name of
    the corresponding neighbour column.
    """
    minority_df = df.filter(f"label = {count_classes(df).minority_label}").select(
        *key_mapping, "vector"
    )
    hits = nearest_others(minority_df, key_mapping, k, "squared_euclidean", approximate)
    return hits.selectExpr(
        *key_mapping, "rank", *key_mapping.values(), "sqrt(score) AS distance"
    )


def generate_smote_rows(
    df: DataFrame,
    key_mapping: Mapping[str, str],
    class_counts: ClassCounts,
    seed: int,
    k: int = 5,
    approximate: bool = False,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance the classes.

    Neighbours are found by `vector`. Each synthetic row's `features` are linearly interpolated, by
    a random fraction `gap`, between a random minority row and one of its `k` neighbours. The result
    includes the keys of both source rows and a 0-based `synthetic_id`.
    """
    minority_df = df.filter(
        f"label = {class_counts.minority_label} AND {class_counts.shortfall} > 0"
    )
    indexed_df = with_shuffled_index(
        minority_df.select(*key_mapping, "vector"), list(key_mapping), seed, "base"
    )
    population_size = max(2, min(class_counts))
    sample_key = ["id"]
    samples_df = df.sparkSession.range(class_counts.shortfall).selectExpr(
        "id AS synthetic_id",
        f"{random_int_below(population_size, seed, 'base', sample_key)} AS base",
        f"int({random_int_below(min(k, population_size - 1), seed, 'neighbour', sample_key)}) + 1 AS rank",
        f"{random_uniform(seed, 'gap', sample_key)} AS gap",
    )
    flagged_df = indexed_df.join(
        samples_df.selectExpr("base", "true AS drawn").distinct(), "base", "left"
    )
    neighbours_df = nearest_others(
        flagged_df, key_mapping, k, "squared_euclidean", approximate, asking="drawn"
    )
    features_df = minority_df.select(*key_mapping, "features")
    pairs_df = (
        neighbours_df.join(samples_df, ["base", "rank"])
        .join(features_df, list(key_mapping))
        .join(
            features_df.toDF(*key_mapping.values(), "far_end"),
            list(key_mapping.values()),
        )
    )
    return pairs_df.selectExpr(
        "synthetic_id",
        f"{class_counts.minority_label} AS label",
        *key_mapping,
        *key_mapping.values(),
        "gap",
        "zip_with(features, far_end, (a, b) -> a + gap * (b - a)) AS features",
    )
