"""Jobs that build enrolment features and prepare them for the dropout model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout import splits
from staycourse.dropout.inputs import (
    BEHAVIOUR_FEATURES,
    NEIGHBOUR_KEY,
    feature_names,
    get_feature_sources,
    feature_table,
    get_string_features,
    with_scaled_features,
    fill_invalid_features,
)
from staycourse.features import assessments, clicks, enrolments
from staycourse.functions.college import (
    LABEL_EXPR,
    in_train_presentations,
    presentation_split,
)
from staycourse.operators import encoding, oversampling
from staycourse.operators.frames import union_all
from staycourse.operators.profiling import approx_describe
from staycourse.plans.run import JobContext
from staycourse.schemas import ENROLMENT_KEY
from staycourse.session import materialise
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.dataset import Dataset
from staycourse.sources.workspace import Workspace

WEEKLY_CUTOFF_DAYS = (7, 14, 21, 28, 35, 42, 49, 56)
_BASE_KEY = {
    "code_module": "base_module",
    "code_presentation": "base_presentation",
    "id_student": "base_student",
}


def enrolment_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build click, score and registration features for each enrolment as of the cut-off day."""
    tables = Dataset(spark, data_dir).open(*get_feature_sources(settings.features))
    return feature_table(tables, settings.features)


def leak_free_enrolment_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build labelled point-in-time features for students still registered on the cut-off day."""
    tables = Dataset(spark, data_dir).open(*enrolments.ENROLMENT_SOURCES)
    features_df = enrolments.build_enrolment_features(
        tables, settings.features.cutoff_day, strict=True
    )
    feature_cols = [*clicks.CLICK_FEATURES, *assessments.ASSESSMENT_FEATURES]
    return features_df.selectExpr(
        *ENROLMENT_KEY, f"{LABEL_EXPR} AS label", *feature_cols
    )


def click_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute click features for all students active by the cut-off day, enrolled or not."""
    clicks_df = Dataset(spark, data_dir)["student_vle"]
    return clicks.click_features(clicks_df, settings.features.cutoff_day)


def assessment_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute score and late-submission features for students who submitted an early assessment."""
    tables = Dataset(spark, data_dir).open("student_assessment", "assessments")
    return assessments.assessment_features(
        tables["student_assessment"],
        tables["assessments"],
        settings.features.cutoff_day,
        settings.features.strict_cutoff,
    )


def weekly_click_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_days: Sequence[int] = WEEKLY_CUTOFF_DAYS,
) -> DataFrame:
    """Snapshot each enrolment's click features at every cut-off day, weekly by default."""
    tables = Dataset(spark, data_dir).open("student_info", "student_vle")
    return clicks.build_click_snapshots(
        tables["student_info"], tables["student_vle"], cutoff_days
    )


def activity_type_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each enrolment's clicks up to the cut-off day, pivoted by activity type."""
    tables = Dataset(spark, data_dir).open("student_info", "student_vle", "vle")
    keys_df = tables["student_info"].select(*ENROLMENT_KEY)
    cutoff_day = settings.features.cutoff_day
    return clicks.with_activity_clicks(
        keys_df, tables["student_vle"], tables["vle"], cutoff_day
    )


def category_codes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the lookup table that maps categorical enrolment features to integer codes."""
    student_info_df = Dataset(spark, data_dir)["student_info"]
    return encoding.build_category_codes(
        student_info_df,
        get_string_features(student_info_df, feature_names(settings.features)),
    )


def model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the dropout model's labelled feature vectors and write a report of their layout."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    feature_cols = feature_names(settings.features)
    inputs_df = materialise(fill_invalid_features(ctx.inputs()))
    num_zeroed = inputs_df.selectExpr("coalesce(sum(zeroed), 0)").first()[0]
    ctx.workspace.write_report(
        "model_inputs", {"feature_names": feature_cols, "cells_zeroed": num_zeroed}
    )
    return inputs_df.drop("zeroed").withMetadata(
        "features", {"names": list(feature_cols)}
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign enrolments to a reproducible random train/test split, stratified by dropout label."""
    split_df = _with_random_split(spark, data_dir, settings)
    Workspace(spark, output_dir).report(
        "split_summary", splits.random_split_summary(split_df)
    )
    return split_df


def split_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size and dropout rate of the random train and test splits and the full dataset."""
    return splits.random_split_summary(_with_random_split(spark, data_dir, settings))


def temporal_split_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Split enrolments by presentation, write them, and return each split's size and overlap."""
    student_info_df = Dataset(spark, data_dir)["student_info"]
    split_df = student_info_df.selectExpr(
        "*", f"{presentation_split(settings.split)} AS split"
    )
    split_table = Workspace(spark, output_dir).table("temporal_split")
    return splits.temporal_split_summary(
        split_table.replace(split_df, partition_by=["split"])
    )


def standard_scale_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise the model inputs using the training presentations' mean and standard deviation."""
    return _scaled_inputs(JobContext(spark, data_dir, settings), "standard").drop(
        "features"
    )


def minmax_scale_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Min-max scale the model inputs using the training presentations' range, without clipping."""
    return _scaled_inputs(JobContext(spark, data_dir, settings), "minmax").drop(
        "features"
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the nearest minority-class neighbours of each minority training row, for SMOTE."""
    train_df = _training_vectors(JobContext(spark, data_dir, settings))
    model_settings = settings.model
    return oversampling.find_minority_neighbours(
        train_df,
        NEIGHBOUR_KEY,
        model_settings.neighbours,
        model_settings.approximate_neighbours,
    )


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `minority_neighbours` with approximate search, which needs far fewer comparisons."""
    approx_settings = settings.override(model={"approximate_neighbours": True})
    return minority_neighbours(spark, data_dir, settings=approx_settings)


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Balance the training set with SMOTE, write it, and return only the synthetic rows."""
    ctx = JobContext(spark, data_dir, settings, output_dir)
    model_settings = settings.model
    train_df = _training_vectors(ctx).selectExpr("*", "vector AS features")
    class_counts = oversampling.count_classes(train_df)
    synthetic_df = oversampling.generate_smote_rows(
        train_df,
        NEIGHBOUR_KEY,
        class_counts,
        model_settings.seed,
        model_settings.neighbours,
        model_settings.approximate_neighbours,
    ).withColumnsRenamed(_BASE_KEY)
    balanced_df = union_all([train_df.drop("vector"), synthetic_df])
    saved_df = ctx.workspace.table("balanced_training_rows").replace(balanced_df)
    return saved_df.filter("synthetic_id IS NOT NULL").select(*synthetic_df.columns)


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quartiles of each behavioural feature by presentation, to detect drift."""
    features_df = enrolment_features(spark, data_dir, settings=settings)
    return approx_describe(features_df, BEHAVIOUR_FEATURES, ["code_presentation"])


def _with_random_split(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    student_info_df = Dataset(spark, data_dir)["student_info"]
    return splits.labelled(student_info_df).withColumn(
        "split", splits.random_split(student_info_df, settings.split)
    )


def _scaled_inputs(ctx: JobContext, method: str, only: str = "true") -> DataFrame:
    is_train_expr = f"{in_train_presentations(ctx.settings.split)} AS is_train"
    return with_scaled_features(
        materialise(ctx.inputs().selectExpr("*", is_train_expr).filter(only)), method
    )


def _training_vectors(ctx: JobContext) -> DataFrame:
    scaled_df = _scaled_inputs(ctx, ctx.settings.model.scaling, only="is_train")
    return scaled_df.selectExpr(*ENROLMENT_KEY, "label", "scaled AS vector")
