"""Tests for text encoders, the course store and the PCA projection of course embeddings."""

from __future__ import annotations

from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from staycourse.catalogue.sparse import build_sparse_embeddings
from staycourse.catalogue.store import CourseStore
from staycourse.plans import (
    embeddings,
    embeddings_sql,
    recommendations,
    search,
    search_sql,
)
from staycourse.plans.run import STORE, JobContext
from staycourse.schemas import COURSE_KEY
from staycourse.settings import DEFAULTS
from staycourse.sources.workspace import Workspace
from tests import brute_force, colleges
from tests.comparison import assert_same_rows, index_by_key, run_sql


def expected_courses(data_dir: str) -> dict[str, dict]:
    return index_by_key(
        run_sql(data_dir, f"WITH {search_sql.STORE_CTE} FROM store"), ["course_id"]
    )


def normalise(vector) -> np.ndarray:
    return np.array(vector) / np.linalg.norm(vector)


def test_store_persists_vector_and_metadata_per_course(spark, awkward_dir, tmp_path):
    store_df = embeddings.build_course_store(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    stored = index_by_key(store_df, ["course_id"])
    expected = expected_courses(awkward_dir)
    assert sorted(row.pop("ordinal") for row in stored.values()) == list(
        range(len(expected))
    )
    for course_id, course in expected.items():
        row, expected_vector = stored[course_id], normalise(course.pop("embedding"))
        np.testing.assert_allclose(row.pop("unit_vector"), expected_vector, atol=1e-12)
        assert row == pytest.approx(course)
    assert list(tmp_path.glob(f"{STORE}/*/metadata/*.snappy.parquet"))
    assert list(tmp_path.glob(f"{STORE}/*/id_map/*.json"))
    assert list(tmp_path.glob("course_features/*/*.csv"))
    similar_df = search.similar_courses(
        spark, "no tables", store_path=str(tmp_path / STORE)
    )
    assert_same_rows(similar_df, run_sql(awkward_dir, search_sql.SIMILAR_COURSES))


def test_vector_search_returns_same_hits_before_and_after_save(
    spark, awkward_dir, tmp_path
):
    context = JobContext(spark, awkward_dir)
    built_store = CourseStore().build(
        context.embeddings, context.course_scaling, DEFAULTS.embedding
    )
    course_id, course = expected_courses(awkward_dir).popitem()
    similar = index_by_key(
        run_sql(awkward_dir, search_sql.SIMILAR_COURSES), ["query_id", "rank"]
    )
    expected_hits = [similar[course_id, rank] for rank in range(1, 6)]
    for store in (built_store, built_store.save(str(tmp_path))):
        assert store.course(course_id).num_students == course["num_students"]
        assert store.embedding(course_id) == pytest.approx(course["embedding"])
        hits = store.search(course["embedding"], k=5).collect()
        assert hits == [
            (hit["course_id"], pytest.approx(hit["score"])) for hit in expected_hits
        ]
    with pytest.raises(ValueError, match="not in the store"):
        store.course("IDLE-2013B")
    with pytest.raises(SparkRuntimeException, match="another width"):
        store.search([1.0, 2.0]).collect()


def test_rebuild_drops_stale_courses_and_preserves_zero_vectors(spark, tmp_path):
    tables = colleges.build_worked_example()
    output_dir = str(tmp_path / "out")
    data_dir = colleges.write(tmp_path / "data", tables)
    assert (
        embeddings.build_course_store(spark, data_dir, output_dir=output_dir).count()
        == 2
    )
    remaining_courses = colleges.make_arrow_table("courses", tables["courses"][1:])
    pq.write_table(remaining_courses, Path(data_dir) / "courses.parquet")
    [row] = embeddings.build_course_store(
        spark, data_dir, output_dir=output_dir
    ).collect()
    assert (row.course_id, row.ordinal, row.unit_vector) == (
        "BBB-2014J",
        0,
        [0.0] * 394,
    )


def test_extend_appends_new_courses_with_existing_scaling(spark, awkward_dir, tmp_path):
    extended = embeddings.extend_course_store(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toArrow()
    rows = index_by_key(extended, ["course_id"]).values()
    courses = expected_courses(awkward_dir).values()
    is_old = np.array([c["code_presentation"] < "2014J" for c in courses])
    stats = np.array(
        [[c[name] for name in DEFAULTS.embedding.statistics] for c in courses]
    )
    ranges = np.ptp(stats[is_old], axis=0)
    scaled = (stats - stats[is_old].min(axis=0)) / np.where(ranges > 0, ranges, 1)
    assert sorted(row["ordinal"] for row in rows) == list(range(len(courses)))
    for row, course, scaled_stats, old in zip(
        rows, courses, scaled, is_old, strict=True
    ):
        assert row["is_new"] == (not old) == (row["ordinal"] >= is_old.sum())
        expected = normalise([*course["embedding"][:384], *scaled_stats])
        np.testing.assert_allclose(row["unit_vector"], expected, atol=1e-12)
    files_before = set(tmp_path.rglob("*"))
    rerun_df = embeddings.extend_course_store(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(rerun_df, extended, tolerance=0)
    assert set(tmp_path.rglob("*")) == files_before


def test_search_and_recommend_preserve_extended_store_entries(spark, tmp_path):
    tables = colleges.awkward()
    options = {"output_dir": str(tmp_path / "out")}
    initial_courses = [course for course in tables["courses"] if course[1] != "2015B"]
    data_dir = colleges.write(tmp_path / "data", tables | {"courses": initial_courses})
    before = index_by_key(
        embeddings.extend_course_store(spark, data_dir, **options), ["course_id"]
    )
    recommendations.recommend_courses(spark, data_dir, **options)
    pq.write_table(
        colleges.make_arrow_table("courses", tables["courses"]),
        f"{data_dir}/courses.parquet",
    )
    query_ids = {
        row.query_id
        for row in search.similar_courses(spark, data_dir, **options).collect()
    }
    after = index_by_key(
        embeddings.extend_course_store(spark, data_dir, **options), ["course_id"]
    )
    assert {course_id: after[course_id] for course_id in before} == before
    assert query_ids == after.keys() > before.keys()


def test_extend_rejects_store_scaled_on_all_courses(spark, tiny_dir, tmp_path):
    embeddings.build_course_store(spark, tiny_dir, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="cannot be extended"):
        embeddings.extend_course_store(spark, tiny_dir, output_dir=str(tmp_path))


def test_extend_scales_on_all_courses_when_training_split_is_empty(spark, awkward_dir):
    settings = DEFAULTS.override(split={"train_presentations": ["1999B"]})
    extended_df = embeddings.extend_course_store(spark, awkward_dir, settings=settings)
    rows = index_by_key(extended_df.where("is_new"), ["course_id"])
    for course_id, course in expected_courses(awkward_dir).items():
        expected = normalise(course["embedding"])
        np.testing.assert_allclose(rows[course_id]["unit_vector"], expected, atol=1e-12)


def test_unbuilt_or_missing_store_raises_clear_error(spark, tmp_path):
    with pytest.raises(RuntimeError, match="build or load it first"):
        CourseStore().save(str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no course store"):
        search.similar_courses(spark, str(tmp_path), store_path=str(tmp_path))


def test_invalid_request_vectors_are_quarantined_with_reasons(
    spark, awkward_dir, tmp_path
):
    search.search_course_store(spark, awkward_dir, output_dir=str(tmp_path))
    rejected = index_by_key(
        Workspace(spark, tmp_path).table("unusable_requests").read(), ["request_id"]
    )
    reasons = [rejected.get(request_id, {}).get("reason") for request_id in range(13)]
    assert (
        reasons
        == [None] * 4 + ["no_vector"] * 3 + ["wrong_length"] * 2 + ["not_finite"] * 4
    )


def test_approx_similar_courses_have_exact_scores_and_high_recall(spark, large_dir):
    courses = expected_courses(large_dir)
    vectors = np.array([course["embedding"] for course in courses.values()])
    ids = list(courses)
    scores = brute_force.compute_pairwise_scores(vectors, vectors, "cosine")
    hits = search.approx_similar_courses(spark, large_dir).toPandas()
    query_idx = hits["query_id"].map(ids.index)
    hit_idx = hits["course_id"].map(ids.index)
    assert (
        len(set(zip(query_idx, hit_idx))) == len(hits) == 10 * len(ids)
        and (query_idx != hit_idx).all()
    )
    np.testing.assert_allclose(hits["score"], scores[query_idx, hit_idx])
    assert (hits["score"] >= np.sort(scores)[query_idx, -11] - 1e-6).mean() >= 0.9


def test_embedding_map_projects_onto_first_two_principal_components(spark, large_dir):
    courses = sorted(expected_courses(large_dir).values(), key=itemgetter(*COURSE_KEY))
    vectors = np.array([course["embedding"] for course in courses])
    centred = vectors - vectors.mean(axis=0)
    components = [
        pc * np.sign(pc[np.abs(pc).argmax()]) for pc in np.linalg.svd(centred)[2][:2]
    ]
    rows = index_by_key(
        embeddings.course_embedding_map(spark, large_dir), COURSE_KEY
    ).values()
    coordinates = [[row["x"], row["y"]] for row in rows]
    np.testing.assert_allclose(
        coordinates, centred @ np.transpose(components), atol=1e-9
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_zero_variance_component_projects_to_zero(spark, tmp_path, count):
    tables = colleges.build_worked_example()
    data_dir = colleges.write(
        tmp_path, {**tables, "courses": tables["courses"][:count]}
    )
    rows = embeddings.course_embedding_map(spark, data_dir).collect()
    assert [(row.x != 0, row.y) for row in rows] == [(count == 2, 0)] * count


@pytest.mark.parametrize(("encoder", "width"), [("tfidf", 384), ("onehot", 4)])
def test_tfidf_and_onehot_encoders_return_distinct_unit_vectors(
    spark, tmp_path, encoder, width
):
    data_dir = colleges.write(tmp_path, colleges.build_worked_example())
    settings = DEFAULTS.override(embedding={"encoder": encoder})
    rows = embeddings.course_text_vectors(spark, data_dir, settings=settings).collect()
    vectors = np.array([row.text_vector for row in rows])
    assert vectors.shape == (2, width)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(2), atol=1e-12)


def test_custom_model_receives_full_texts_in_configured_batch_size(
    spark, large_dir, caplog
):
    def load_model():
        return lambda texts: np.array([[len(text), len(texts)] for text in texts])

    settings = DEFAULTS.override(embedding={"batch_size": 4})
    rows = embeddings.pretrained_text_vectors(
        spark, large_dir, settings=settings, load_model=load_model
    ).collect()
    assert all(row.text_vector[0] == len(row.description) for row in rows)
    assert max(row.text_vector[1] for row in rows) == 4
    assert "a text vector has 2 values instead of 384" in caplog.text


@pytest.mark.usefixtures("nothing_is_small")
def test_pretrained_encoder_falls_back_to_token_vectors_of_any_size(spark, awkward_dir):
    expected = run_sql(awkward_dir, embeddings_sql.TEXT_VECTORS)
    assert_same_rows(embeddings.pretrained_text_vectors(spark, awkward_dir), expected)


def test_custom_encoder_dimension_mismatch_only_warns(spark, tiny_dir, caplog):
    def encoder(courses):
        return courses.selectExpr("*", "array(1D, 0D) AS text_vector")

    rows = embeddings.course_embeddings(spark, tiny_dir, encoder=encoder).collect()
    assert {len(row.embedding) for row in rows} == {12}
    assert "an embedding has 12 values instead of 394" in caplog.text


@pytest.mark.parametrize(("encoder", "width"), [("token_vectors", 768), ("onehot", 4)])
def test_embedding_stats_cover_all_dimensions_for_any_encoder(
    spark, tmp_path, encoder, width
):
    weights = [("course", [0.0] * 767 + [-1.0]), ("aaa", [1.0] * 768)]
    data_dir = colleges.write(
        tmp_path, colleges.build_worked_example() | {"token_vectors": weights}
    )
    options = {"settings": DEFAULTS.override(embedding={"encoder": encoder})}
    rows = embeddings.course_embeddings(spark, data_dir, **options).collect()
    matrix = np.array([row.embedding for row in rows])
    blocks = {"all": matrix, "text": matrix[:, :width], "numeric": matrix[:, width:]}
    statistics = embeddings.embedding_stats(spark, data_dir, **options).collect()
    assert {row[0]: row[1:] for row in statistics} == {
        name: pytest.approx(
            (*block.shape, block.min(), block.max(), block.mean(), block.std())
        )
        for name, block in blocks.items()
    }


def test_embed_courses_from_csv_returns_exact_tfidf_embeddings(
    spark, awkward_dir, tmp_path
):
    result = embeddings.embed_courses_from_csv(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    terms = index_by_key(
        run_sql(awkward_dir, embeddings_sql.TFIDF_VECTORS), [*COURSE_KEY, "term"]
    )
    dense = index_by_key(
        run_sql(awkward_dir, embeddings_sql.COURSE_EMBEDDINGS), COURSE_KEY
    )
    vocab = sorted({key[-1] for key in terms})
    actual = index_by_key(result, COURSE_KEY)
    assert actual.keys() == dense.keys()
    for course, row in actual.items():
        expected = {
            vocab.index(key[-1]): t["weight"]
            for key, t in terms.items()
            if key[:2] == course
        }
        expected |= dict(enumerate(dense[course]["embedding"][-10:], len(vocab)))
        assert (row["vector_size"], row["positions"]) == (
            len(vocab) + 10,
            list(expected),
        )
        assert row["entries"] == pytest.approx(list(expected.values()))
        assert row["description"] == dense[course]["description"]
    assert len(Workspace(spark, tmp_path).read_report("table_sizes")) == 7


def test_missing_weights_error_lists_alternative_encoders(spark, empty_dir):
    assert embeddings.embed_courses_from_csv(spark, empty_dir).isEmpty()
    with pytest.raises(FileNotFoundError, match="pretrained.*tfidf"):
        embeddings.embed_courses_from_csv(spark, empty_dir, settings=DEFAULTS)


def test_sparse_onehot_embeddings_support_high_cardinality_modules(spark):
    settings = DEFAULTS.override(embedding={"encoder": "onehot"}).embedding
    key_exprs = [
        "format_string('M%06d', id) AS code_module",
        "'2013J' AS code_presentation",
    ]
    courses = spark.range(70_000).selectExpr(
        *key_exprs, *(f"id AS {n}" for n in settings.statistics)
    )
    [last] = (
        build_sparse_embeddings(courses, {}, settings)
        .where("code_module = 'M069999'")
        .collect()
    )
    assert (last.vector_size, last.positions) == (70_011, list(range(69_999, 70_011)))
    assert last.entries == pytest.approx([0.5**0.5] * 2 + [1.0] * 10)
