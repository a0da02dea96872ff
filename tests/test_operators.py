"""Tests for the ranking, splitting, encoding, scaling and metric operators on synthetic data."""

from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings

from staycourse.functions.sql import text
from staycourse.operators import metrics
from staycourse.operators.encoding import UNKNOWN_CODE, CategoryEncoder
from staycourse.operators.frames import fill_missing, create_local_df
from staycourse.operators.lookup import LookupTable
from staycourse.operators.profiling import describe
from staycourse.operators.ranking import with_shuffled_index, with_row_number
from staycourse.operators.scaling import fit_scaling
from staycourse.operators.vectors import with_pca_projection
from staycourse.session import conf_defaults
from tests import brute_force
from tests.comparison import index_by_key


@pytest.fixture
def many_partitions(spark):
    with conf_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS g", "id % 5 AS tie"
    )
    ranked = (
        with_row_number(df, ["g"], ["tie", "id"])
        .toPandas()
        .sort_values(["g", "tie", "id"])
    )
    assert len(ranked) == 3000
    assert ranked["rank"].tolist() == (ranked.groupby("g").cumcount() + 1).tolist()


def test_shuffled_index_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    index_by_id = dict(with_shuffled_index(df, ["id"]).collect())
    assert sorted(index_by_id.values()) == list(range(20_000))
    assert index_by_id == dict(with_shuffled_index(df.repartition(3), ["id"]).collect())


@pytest.mark.parametrize("distinct", [5, 700])
def test_category_codes_follow_code_point_order_at_low_and_high_cardinality(
    spark, distinct
):
    values = [None, "😀", "～", "it's", *(f"v{n}" for n in range(distinct))]
    train_df = create_local_df(
        spark, [(value, "same") for value in values], "a string, b string"
    )
    fitted = CategoryEncoder.fit(train_df, ["a", "b"])
    input_df = train_df.union(
        create_local_df(spark, [("new", "same")], train_df.schema)
    )
    sorted_values = sorted(value or "" for value in values)
    expected = {value: (sorted_values.index(value or ""), 0) for value in values}
    for encoder in (fitted, CategoryEncoder.from_codes(fitted.codes)):
        encoded = encoder.transform(input_df, {"a": "x", "b": "y"}).collect()
        assert {row.a: (row.x, row.y) for row in encoded} == expected | {
            "new": (UNKNOWN_CODE, 0)
        }


@pytest.mark.parametrize(
    ("method", "expected"),
    [("standard", [3, 0.9]), ("minmax", [2, 0.9]), ("none", [5, 1])],
)
def test_scaling_uses_population_statistics_and_only_centres_constant_features(
    spark, method, expected
):
    df = create_local_df(spark, [([1.0, 0.1],), ([3.0, 0.1],)] * 3, "v array<double>")
    scaled_expr = fit_scaling(df, "v", method).of("array(5D, 1D)")
    assert spark.sql(f"SELECT {scaled_expr}").first()[0] == pytest.approx(
        expected, abs=1e-12
    )
    assert fit_scaling(df.limit(0), "v", method) is None


def test_fill_missing_preserves_column_types(spark):
    schema = "a double, b float, c int, d string, e boolean"
    df = create_local_df(
        spark, [(nan, inf, None, None, None), (-inf, 1.5, 2, " ", True)], schema
    )
    filled_df = fill_missing(df)
    assert filled_df.dtypes == df.dtypes
    assert filled_df.collect() == [(0, 0, 0, "", False), (0, 1.5, 2, " ", True)]


def test_string_literals_round_trip_special_characters(spark):
    values = ["", "it's", "a\\", '"', "${env:HOME}", "😀\n", "'); --"]
    assert list(spark.sql(f"SELECT {', '.join(map(text, values))}").first()) == values


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Score groups that are spread out, tied, tightly clustered, near-identical or single-class."""
    rng = np.random.default_rng(0)
    labels = (rng.random(800) < 0.3).astype("int32")
    base_scores = (rng.random(800) + 0.3 * labels) / 1.3
    groups = {
        "wide": (labels, base_scores),
        "tied": (labels, base_scores.round(1)),
        "crowded": (labels, 0.3 + base_scores * 1e-5),
        "noise": (labels, 0.5 + base_scores * 1e-12),
        "stayers": (labels * 0, base_scores),
    }
    return pd.concat(
        pd.DataFrame({"g": name, "label": y, "probability": p})
        for name, (y, p) in groups.items()
    )


@pytest.mark.parametrize("rounded", [True, False])
def test_roc_auc_matches_brute_force(spark, scores, rounded):
    actual = index_by_key(
        metrics.roc_auc(spark.createDataFrame(scores), ["g"], rounded), ["g"]
    )
    for name, group in scores.groupby("g"):
        probabilities = (
            group["probability"].round(9) if rounded else group["probability"]
        )
        expected = brute_force.roc_auc(
            group["label"].to_numpy(), probabilities.to_numpy()
        )
        assert actual[name]["roc_auc"] == pytest.approx(expected, abs=1e-12)


def test_approximate_roc_auc_is_within_tolerance_for_clustered_scores(spark, scores):
    actual = index_by_key(
        metrics.approx_roc_auc(spark.createDataFrame(scores), ["g"]), ["g"]
    )
    for name, group in scores.groupby("g"):
        expected = brute_force.roc_auc(
            group["label"].to_numpy(), group["probability"].to_numpy()
        )
        assert actual[name]["roc_auc"] == pytest.approx(expected, abs=0.005)
        assert actual[name]["positives"] == group["label"].sum()


def test_threshold_sweep_flags_probability_equal_to_threshold(spark):
    thresholds = np.arange(101) / 100
    probabilities = np.concatenate([thresholds, np.nextafter(thresholds[1:], 0)])
    df = spark.createDataFrame(pd.DataFrame({"label": 1, "probability": probabilities}))
    sweep = index_by_key(metrics.threshold_sweep(df), ["threshold_pct"])
    assert [row["tp"] for row in sweep.values()] == [
        (probabilities >= t).sum() for t in thresholds
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count", [1, 2, 1000])
def test_quartiles_are_exact_and_interpolated(spark, count):
    rng = np.random.default_rng(count)
    pdf = pd.DataFrame(
        {"real": rng.normal(size=count), "lumpy": rng.integers(3, size=count)}
    )
    actual = index_by_key(describe(spark.createDataFrame(pdf), list(pdf)), ["feature"])
    for name, expected in pdf.describe().items():
        values = np.array(list(actual[name].values())[1:], float)
        np.testing.assert_allclose(values, expected, atol=1e-12)


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_distributes_hot_key_without_aqe(spark):
    df = spark.range(0, 6000, 1, 40).selectExpr("if(id % 10 = 0, id, 7) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    with conf_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = (
            LookupTable(lookup_df, "key")
            .join(df, "left")
            .selectExpr("*", "spark_partition_id()")
        )
        actual = joined_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize("rank", [0, 1, 30])
def test_pca_projection_matches_svd_for_high_dimensional_low_rank_vectors(spark, rank):
    rng = np.random.default_rng(rank)
    points = rng.normal(size=(80, rank)) @ rng.normal(size=(rank, 394)) + rng.normal(
        size=394
    )
    df = create_local_df(spark, enumerate(points.tolist()), "id int, v array<double>")
    actual = sorted(with_pca_projection(df, "v", ["x", "y"]).drop("v").collect())
    u, singular_values, _ = np.linalg.svd(points - points.mean(axis=0))
    np.testing.assert_allclose(
        np.abs(actual)[:, 1:], np.abs(u[:, :2] * singular_values[:2]), atol=1e-9
    )
