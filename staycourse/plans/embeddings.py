"""Jobs that compute course embeddings and save them to the course store.

Jobs with an `encoder` parameter accept any `TextEncoder` as an override for the configured one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.catalogue import text
from staycourse.catalogue.embeddings import (
    fit_course_scaling,
    warn_on_dimension_mismatch,
)
from staycourse.catalogue.sentence_models import SentenceModel
from staycourse.catalogue.sparse import build_sparse_embeddings
from staycourse.catalogue.store import CourseStore
from staycourse.catalogue.text import TextEncoder
from staycourse.features.courses import course_features
from staycourse.functions.college import COURSE_ID_EXPR, in_train_presentations
from staycourse.operators.profiling import vector_statistics
from staycourse.operators.vectors import with_pca_projection
from staycourse.plans.run import STORE, JobContext
from staycourse.schemas import COURSE_KEY, SOURCE_TABLES
from staycourse.session import materialise, run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.audits import table_sizes
from staycourse.sources.dataset import CsvDataset, Dataset
from staycourse.sources.workspace import Workspace

TFIDF_SETTINGS = DEFAULTS.override(embedding={"encoder": "tfidf"})


def course_text_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Generate a text description of each course and encode it as a unit vector."""
    ctx = JobContext(spark, data_dir, settings, encoder=encoder)
    encode, catalogue_df = run_concurrently(
        spark, lambda: ctx.encoder, lambda: ctx.catalogue
    )
    encoded_df = encode(text.with_description(catalogue_df))
    return encoded_df.select(*COURSE_KEY, "description", "text_vector")


def pretrained_text_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    load_model: Callable[[], SentenceModel] | None = None,
) -> DataFrame:
    """Encode all course descriptions in batches with a user-supplied sentence model.

    The model comes from `load_model` if given. Otherwise the job uses the model named in the
    settings when the encoder is 'pretrained', and falls back to the weights in `token_vectors`.
    """
    ctx = JobContext(spark, data_dir, settings)
    if load_model is None:
        encoder = text.build_batched_encoder(ctx.data, settings.embedding)
    else:
        encoder = text.build_pretrained_encoder(
            load_model, settings.embedding.batch_size
        )
    encoded_df = materialise(
        course_text_vectors(spark, data_dir, settings=settings, encoder=encoder)
    )
    warn_on_dimension_mismatch(
        encoded_df, "text_vector", settings.embedding.text_width, "a text vector"
    )
    return encoded_df


def course_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode course descriptions as sparse TF-IDF vectors, which need no encoder weights."""
    return text.compute_tfidf_weights(
        text.with_description(JobContext(spark, data_dir).catalogue)
    )


def course_onehot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each course's module and presentation as a sparse vector."""
    return text.with_onehot_indices(
        JobContext(spark, data_dir).catalogue.select(*COURSE_KEY)
    )


def course_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Write the course features and an embedding of each course's description and statistics."""
    _, embeddings_df = _save_embeddings(
        JobContext(spark, data_dir, settings, output_dir, encoder=encoder)
    )
    return embeddings_df


def embed_courses_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = TFIDF_SETTINGS,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Write course features and sparse embeddings using only the seven source CSV files.

    If `csv_dir` is omitted, the tables in `data_dir` are first exported to CSV. The encoder
    defaults to 'tfidf'; custom `settings` must specify their encoder explicitly.
    """
    workspace = Workspace(spark, output_dir)
    if csv_dir is None:
        csv_dataset = Dataset(spark, data_dir).export_csv(workspace.path("csv"))
    else:
        csv_dataset = CsvDataset(spark, csv_dir)
    features_table = workspace.table("course_features", "csv")
    features_df, _ = run_concurrently(
        spark,
        partial(
            features_table.replace, course_features(csv_dataset.open(*SOURCE_TABLES))
        ),
        partial(workspace.report, "table_sizes", table_sizes(csv_dataset)),
    )
    embeddings_df = build_sparse_embeddings(
        features_df, csv_dataset, settings.embedding
    )
    return workspace.table("sparse_course_embeddings").replace(embeddings_df)


def embedding_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics of embedding values, overall and for the text and numeric blocks."""
    embedded_df = JobContext(spark, data_dir, settings).embedded()
    numeric_dims = len(settings.embedding.statistics)
    numeric_slice = slice(-numeric_dims, None) if numeric_dims else slice(0)
    blocks = {
        "all": slice(None),
        "text": slice(-numeric_dims or None),
        "numeric": numeric_slice,
    }
    return vector_statistics(embedded_df, "embedding", blocks, settings.embedding.width)


def course_embedding_map(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the course embeddings onto their first two principal components for plotting."""
    embeddings_df = JobContext(spark, data_dir, settings).embeddings
    return with_pca_projection(embeddings_df, "embedding", ["x", "y"]).select(
        *COURSE_KEY, "x", "y"
    )


def build_course_store(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Build the course store from the saved features and embeddings, save it and read it back."""
    ctx = JobContext(spark, data_dir, settings, output_dir, encoder=encoder)
    features_df, embeddings_df = _save_embeddings(ctx)
    embedded_df = features_df.join(embeddings_df, COURSE_KEY).selectExpr(
        "*", f"{COURSE_ID_EXPR} AS course_id"
    )
    scaling = fit_course_scaling(features_df, settings.embedding)
    store = CourseStore().build(embedded_df, scaling, settings.embedding)
    return store.save(ctx.workspace.path(STORE), ctx.store_fingerprint).entries()


def extend_course_store(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Append new courses to the saved store without changing existing vectors or ordinals.

    If the output directory has no store yet, one is first built from the training presentations.
    `is_new` flags courses from all other presentations. A store whose scaling was fitted on a
    different set of courses, such as one from `build_course_store`, is rejected.
    """
    entries_df = (
        JobContext(spark, data_dir, settings, output_dir, encoder=encoder)
        .extended_store()
        .entries()
    )
    is_new_expr = f"NOT {in_train_presentations(settings.split)} AS is_new"
    return entries_df.selectExpr("course_id", "ordinal", is_new_expr, "unit_vector")


def _save_embeddings(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    """Write and return the course features and embeddings, reusing them if both are up to date."""
    features_table = ctx.workspace.table("course_features", "csv")
    embeddings_table = ctx.workspace.table("course_embeddings")
    fingerprint = ctx.store_fingerprint
    if all(
        ctx.can_reuse(name, fingerprint)
        for name in ("course_features", "course_embeddings")
    ):
        return features_table.read(), embeddings_table.read()
    embedded_df = ctx.embedded().select(*COURSE_KEY, "description", "embedding")
    saved_features_df, saved_embeddings_df = run_concurrently(
        ctx.spark,
        partial(features_table.replace, ctx.courses, fingerprint),
        partial(embeddings_table.replace, embedded_df, fingerprint),
    )
    warn_on_dimension_mismatch(
        saved_embeddings_df, "embedding", ctx.settings.embedding.width, "an embedding"
    )
    return saved_features_df, saved_embeddings_df
