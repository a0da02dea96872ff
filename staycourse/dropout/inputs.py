"""Convert enrolment features into labelled feature vectors for training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.features.clicks import (
    ACTIVITY_FEATURES,
    CLICK_FEATURES,
    with_activity_clicks,
)
from staycourse.features.enrolments import ENROLMENT_SOURCES, build_enrolment_features
from staycourse.functions.college import LABEL_EXPR
from staycourse.functions.numbers import finite_or_zero, is_finite
from staycourse.functions.vectors import assemble_vector
from staycourse.operators.encoding import CategoryEncoder
from staycourse.operators.scaling import fit_scaling
from staycourse.schemas import ENROLMENT_KEY, Tables
from staycourse.settings import FeatureSettings

# Model features, in order. The outcome, the withdrawal day and the last submission day are
# excluded to prevent target leakage.
PERSONAL_FEATURES = (
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
)
BEHAVIOUR_FEATURES = (
    *CLICK_FEATURES,
    "avg_score",
    "std_score",
    "min_score",
    "max_score",
    "num_assessments_submitted",
    "num_late_submissions",
    "date_registration",
)

NEIGHBOUR_KEY = {
    "code_module": "neighbour_module",
    "code_presentation": "neighbour_presentation",
    "id_student": "neighbour_student",
}


def feature_names(settings: FeatureSettings) -> tuple[str, ...]:
    """Return the feature names in the order they appear in the `features` vector."""
    activity_features = ACTIVITY_FEATURES if settings.activity_types else ()
    return (
        *PERSONAL_FEATURES,
        *BEHAVIOUR_FEATURES,
        *activity_features,
        *settings.extra_columns,
    )


def get_feature_sources(settings: FeatureSettings) -> tuple[str, ...]:
    """Return the names of the source tables needed to build the features."""
    return (*ENROLMENT_SOURCES, "vle") if settings.activity_types else ENROLMENT_SOURCES


def feature_table(
    tables: Tables, settings: FeatureSettings, clicks: DataFrame | None = None
) -> DataFrame:
    """Build the enrolment feature table with all columns required by the settings."""
    table = build_enrolment_features(
        tables, settings.cutoff_day, settings.strict_cutoff, clicks
    )
    if not settings.activity_types:
        return table
    return with_activity_clicks(
        table, tables["student_vle"], tables["vle"], settings.cutoff_day
    )


def get_string_features(table: DataFrame, feature_columns: Sequence[str]) -> list[str]:
    """Return the feature columns that have string type in `table`."""
    dtypes = dict(table.dtypes)
    return [name for name in feature_columns if dtypes.get(name) == "string"]


def build_model_inputs(
    table: DataFrame,
    feature_columns: Sequence[str],
    encoder: CategoryEncoder,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the enrolment key, `keep_columns`, binary `label` and `features` for each row."""
    encoded_columns = {
        name: f"_code_of_{name}" for name in get_string_features(table, feature_columns)
    }
    features = assemble_vector(
        encoded_columns.get(name, name) for name in feature_columns
    )
    return encoder.transform(table, encoded_columns).selectExpr(
        *ENROLMENT_KEY,
        *keep_columns,
        f"{LABEL_EXPR} AS label",
        f"{features} AS features",
    )


def fill_invalid_features(inputs: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite values in `features` with 0, and count them in `zeroed`."""
    return inputs.withColumns(
        {
            "zeroed": F.expr(
                f"size(filter(features, x -> {is_finite('x')} IS NOT TRUE))"
            ),
            "features": F.expr(f"transform(features, x -> {finite_or_zero('x')})"),
        }
    )


def with_scaled_features(inputs: DataFrame, method: str) -> DataFrame:
    """Add `scaled`, fitting the scaler on the `is_train` rows; return no rows if there are none."""
    scaling = fit_scaling(inputs.filter("is_train"), "features", method)
    if scaling is None:
        return inputs.selectExpr("*", "features AS scaled").filter("false")
    return inputs.selectExpr("*", f"{scaling.of('features')} AS scaled")
