"""Course descriptions and the encoders that turn them into vectors.

An encoder is any function that adds `text_vector` to a DataFrame of courses with a `description`.
An embedding does not weight the text vector relative to the statistics, so all encoders in this
module return unit vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from staycourse.catalogue.sentence_models import (
    MODEL_LOADERS,
    WORD_PATTERN,
    SentenceModel,
    TokenVectorModel,
)
from staycourse.functions.numbers import safe_divide
from staycourse.functions.vectors import unit_vector
from staycourse.operators.encoding import CategoryEncoder
from staycourse.operators.lookup import LookupTable
from staycourse.operators.matrices import matrix_to_list_array
from staycourse.operators.sizing import collect_if_small
from staycourse.operators.vectors import weighted_sums
from staycourse.schemas import COURSE_KEY, Tables
from staycourse.session import broadcast_object, materialise, spread
from staycourse.settings import EmbeddingSettings

TextEncoder = Callable[[DataFrame], DataFrame]

# Placeholders, in order: module, presentation, number of students and duration in days.
_DESCRIPTION_TEMPLATE = (
    "Course %s offered in semester %s. Enrolled %d students. Duration %d days."
)
_ASCII_LOWER_EXPR = f"translate(description, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS_EXPR = f"regexp_extract_all({_ASCII_LOWER_EXPR}, '{WORD_PATTERN}', 0)"


def with_description(courses: DataFrame) -> DataFrame:
    """Add a `description` column; requires `num_students` and `duration_days`."""
    description = F.format_string(
        _DESCRIPTION_TEMPLATE, *COURSE_KEY, "num_students", "duration_days"
    )
    return courses.withColumn("description", description)


def build_text_encoder(tables: Tables, settings: EmbeddingSettings) -> TextEncoder:
    """Build the encoder selected by `settings.encoder`."""
    if settings.encoder == "token_vectors":
        return build_token_vector_encoder(
            _get_token_vectors(tables), settings.text_width
        )
    if settings.encoder == "pretrained":
        return build_batched_encoder(tables, settings)
    if settings.encoder == "tfidf":
        return partial(_encode_tfidf, width=settings.text_width)
    return _encode_onehot


def build_batched_encoder(tables: Tables, settings: EmbeddingSettings) -> TextEncoder:
    """Build a batch encoder from the pretrained model if configured, otherwise `token_vectors`.

    Falls back to an equivalent join-based encoder if the token vectors are too large to broadcast.
    """
    if settings.encoder == "pretrained":
        load_model = partial(
            MODEL_LOADERS[settings.runtime], settings.model_name, settings.device
        )
    else:
        weights = _get_token_vectors(tables)
        width = settings.text_width
        if (load_model := _broadcast_token_vectors(weights, width)) is None:
            return partial(_encode_with_joins, token_vectors=weights, width=width)
    return build_pretrained_encoder(load_model, settings.batch_size)


def build_pretrained_encoder(
    load_model: Callable[[], SentenceModel], batch_size: int
) -> TextEncoder:
    """Build an encoder that runs batch inference with a user's model, loaded once per worker.

    `load_model` returns a function that maps a list of texts to a matrix with one row per text.
    """

    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()
        return lambda texts: np.asarray(model(texts.ravel().tolist()), np.float64)

    encode = predict_batch_udf(
        make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size
    )
    return partial(_encode_with_udf, encode=encode)


def build_token_vector_encoder(token_vectors: DataFrame, width: int) -> TextEncoder:
    """Build a `TokenVectorModel` encoder: a UDF if the weights can be broadcast, otherwise joins."""
    load_model = _broadcast_token_vectors(token_vectors, width)
    if load_model is None:
        return partial(_encode_with_joins, token_vectors=token_vectors, width=width)

    @F.arrow_udf("array<double>")
    def encode(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(load_model()(texts.to_pylist()))

    return partial(_encode_with_udf, encode=encode)


def compute_tfidf_weights(courses: DataFrame) -> DataFrame:
    """Compute L2-normalised TF-IDF weights, with one row per course and description term.

    `courses` is scanned several times, so it should be stored or materialised.
    """
    term_counts = _count_words(courses, "term", "term_count")
    doc_frequencies = (
        courses.selectExpr(f"explode(array_distinct({_WORDS_EXPR})) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS num_courses"))
    )
    tfidf = f"term_count * ln({courses.count() + 1} / (num_courses + 1))"
    return (
        LookupTable(materialise(doc_frequencies), "term")
        .join(term_counts)
        .withColumn(
            "squares",
            F.expr(f"sum(pow({tfidf}, 2))").over(Window.partitionBy(*COURSE_KEY)),
        )
        .selectExpr(
            *term_counts.columns,
            "num_courses",
            f"{safe_divide(tfidf, 'sqrt(squares)')} AS weight",
        )
    )


def with_onehot_indices(courses: DataFrame) -> DataFrame:
    """Add `vector_size` and the one-hot indices of the module and presentation, modules first.

    `courses` is scanned several times, so it should be stored or materialised.
    """
    encoder = CategoryEncoder.fit(courses, COURSE_KEY)
    counts = encoder.codes.selectExpr(
        "count_if(column_name = 'code_module')", "count(*)"
    )
    num_modules, vector_size = counts.first()
    encoded = encoder.transform(
        courses, {"code_module": "module", "code_presentation": "run"}
    )
    return encoded.selectExpr(
        *courses.columns,
        f"{vector_size}L AS vector_size",
        "bigint(module) AS module_index",
        f"run + {num_modules}L AS presentation_index",
    )


def _get_token_vectors(tables: Tables) -> DataFrame:
    if "token_vectors" not in tables:
        raise FileNotFoundError(
            "the data has no table token_vectors; set embedding.encoder to pretrained for a"
            " sentence model of your own, or to tfidf, which needs no weights"
        )
    return tables["token_vectors"]


def _broadcast_token_vectors(
    weights: DataFrame, width: int
) -> Callable[[], SentenceModel] | None:
    """Broadcast the weights and return a model loader, or None if they exceed the size limit."""
    table = collect_if_small(weights.select("token", "vector"))
    if table is None:
        return None
    model = broadcast_object(weights.sparkSession, TokenVectorModel(table, width))
    return lambda: model.value


def _count_words(courses: DataFrame, word_column: str, count_column: str) -> DataFrame:
    words = courses.selectExpr(*COURSE_KEY, f"explode({_WORDS_EXPR}) AS {word_column}")
    return words.groupBy(*COURSE_KEY, word_column).agg(
        F.expr(f"count(*) AS {count_column}")
    )


def _encode_with_udf(courses: DataFrame, encode: Callable[[str], Column]) -> DataFrame:
    return spread(courses, *COURSE_KEY).withColumn("text_vector", encode("description"))


def _encode_with_joins(
    courses: DataFrame, token_vectors: DataFrame, width: int
) -> DataFrame:
    vocabulary = token_vectors.selectExpr("token AS word", "true AS known")
    tokens = (
        _count_words(courses, "word", "n")
        .join(vocabulary, "word", "left")
        .selectExpr(
            *COURSE_KEY,
            "n",
            "explode(if(known, array(word), split(word, ''))) AS token",
        )
        .join(token_vectors, "token", "left_semi")
        .groupBy(*COURSE_KEY, "token")
        .agg(F.expr("sum(n) AS weight"))
    )
    sums = weighted_sums(tokens, token_vectors, "token", COURSE_KEY)
    return _with_unit_vectors(courses, sums, width)


def _encode_tfidf(courses: DataFrame, width: int) -> DataFrame:
    """Encode TF-IDF weights as dense vectors of size `width` using feature hashing."""
    dense = f"transform(sequence(0L, {width - 1}L), i -> coalesce(try_element_at(sparse, i), 0D))"
    vectors = (
        compute_tfidf_weights(courses)
        .groupBy(*COURSE_KEY, F.expr(f"pmod(xxhash64(term), {width}) AS place"))
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy(*COURSE_KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(place, weight))) AS sparse"))
        .selectExpr(*COURSE_KEY, f"{dense} AS vector")
    )
    return _with_unit_vectors(courses, vectors, width)


def _encode_onehot(courses: DataFrame) -> DataFrame:
    onehot = """transform(sequence(0, vector_size - 1),
                        i -> if(i IN (module_index, presentation_index), sqrt(0.5D), 0D))"""
    return with_onehot_indices(courses).selectExpr(
        *courses.columns, f"{onehot} AS text_vector"
    )


def _with_unit_vectors(courses: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    text_vector = (
        f"coalesce({unit_vector('vector')}, array_repeat(0D, {width})) AS text_vector"
    )
    return courses.join(vectors, COURSE_KEY, "left").selectExpr(
        *courses.columns, text_vector
    )
