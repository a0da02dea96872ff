"""Course embeddings: the encoded description concatenated with the scaled course statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from staycourse.catalogue.text import TextEncoder, with_description
from staycourse.functions.college import COURSE_ID_EXPR
from staycourse.functions.vectors import assemble_vector
from staycourse.operators.scaling import Scaling, fit_scaling
from staycourse.settings import EmbeddingSettings

_log = logging.getLogger(__name__)


def fit_course_scaling(courses: DataFrame, settings: EmbeddingSettings) -> Scaling:
    """Fit a scaler on the course statistics, or return identity scaling if `courses` is empty."""
    scaling = fit_scaling(
        courses, assemble_vector(settings.statistics), settings.scaling
    )
    return scaling or Scaling.identity(len(settings.statistics))


def embed_courses(
    courses: DataFrame,
    encoder: TextEncoder,
    scaling: Scaling,
    settings: EmbeddingSettings,
) -> DataFrame:
    """Add `course_id`, `description` and the un-normalised `embedding` to course features."""
    return encoder(with_description(courses)).selectExpr(
        f"{COURSE_ID_EXPR} AS course_id",
        *courses.columns,
        "description",
        f"concat(text_vector, {scaling.of(assemble_vector(settings.statistics))}) AS embedding",
    )


def warn_on_dimension_mismatch(
    vectors: DataFrame, column: str, expected_dim: int, label: str
) -> None:
    """Log a warning if any vector does not have the expected dimension."""
    dimensions = vectors.selectExpr(f"array_size({column}) AS width")
    if mismatch := dimensions.filter(f"NOT width <=> {expected_dim}").first():
        _log.warning(
            "%s has %s values instead of %d", label, mismatch.width, expected_dim
        )
