"""Sparse course embeddings of any dimension: sorted indices (`positions`) and values (`entries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.catalogue import text
from staycourse.catalogue.embeddings import fit_course_scaling
from staycourse.functions.vectors import assemble_vector
from staycourse.operators.lookup import LookupTable
from staycourse.operators.ranking import with_row_number
from staycourse.schemas import COURSE_KEY, Tables
from staycourse.session import materialise
from staycourse.settings import EmbeddingSettings


def build_sparse_embeddings(
    courses: DataFrame, tables: Tables, settings: EmbeddingSettings
) -> DataFrame:
    """Concatenate each course's sparse text vector with all of its scaled statistics.

    'tfidf' has one dimension per term, in code point order, and 'onehot' has one per module and
    presentation. `courses` is scanned several times, so it should be stored or materialised.
    """
    with_descriptions = text.with_description(courses)
    if settings.encoder == "tfidf":
        encoded = _with_tfidf_vectors(with_descriptions)
    elif settings.encoder == "onehot":
        indices_expr = "array(module_index, presentation_index) AS positions"
        values_expr = "array_repeat(sqrt(0.5D), 2) AS entries"
        encoded = text.with_onehot_indices(with_descriptions).selectExpr(
            "*", indices_expr, values_expr
        )
    else:
        encoded = text.build_text_encoder(tables, settings)(
            with_descriptions
        ).selectExpr(
            "*",
            "bigint(size(text_vector)) AS vector_size",
            "transform(text_vector, (x, place) -> bigint(place)) AS positions",
            "text_vector AS entries",
        )
    scaled_stats = fit_course_scaling(courses, settings).of(
        assemble_vector(settings.statistics)
    )
    return encoded.selectExpr(
        *COURSE_KEY,
        "description",
        f"vector_size + {len(settings.statistics)} AS vector_size",
        f"concat(positions, transform({scaled_stats}, (x, place) -> vector_size + place)) AS positions",
        f"concat(entries, {scaled_stats}) AS entries",
    )


def _with_tfidf_vectors(courses: DataFrame) -> DataFrame:
    terms = materialise(text.compute_tfidf_weights(courses))
    vocabulary = materialise(
        with_row_number(terms.select("term").distinct(), [], ["term"])
    )
    sorted_terms = F.expr(
        "sort_array(collect_list(struct(rank - 1 AS place, weight))) AS terms"
    )
    vectors = (
        LookupTable(vocabulary, "term")
        .join(terms)
        .groupBy(*COURSE_KEY)
        .agg(sorted_terms)
    )
    return courses.join(vectors, COURSE_KEY).selectExpr(
        "*",
        f"{vocabulary.count()}L AS vector_size",
        "terms.place AS positions",
        "terms.weight AS entries",
    )
