"""Tests for tuning, saving and overriding the decision threshold."""

from __future__ import annotations

from staycourse.dropout.model import DropoutModel
from staycourse.plans import scoring, scoring_sql
from staycourse.plans.run import JobContext
from staycourse.settings import DEFAULTS
from tests.comparison import run_sql


def compute_confusion_matrix(scored_pdf, threshold: float) -> list[int]:
    predicted = scored_pdf["probability"].round(9) >= threshold
    return [
        ((scored_pdf["label"] == label) & (predicted == p)).sum()
        for label in (0, 1)
        for p in (0, 1)
    ]


def test_tuned_threshold_maximises_training_f1_and_is_saved(
    spark, sample_dir, tmp_path
):
    scored_pdf = run_sql(sample_dir, scoring_sql.SCORED_ENROLMENTS).to_pandas()
    presentations = scored_pdf["code_presentation"]
    splits = {
        "train": scored_pdf[presentations < "2014J"],
        "test": scored_pdf[presentations == "2014J"],
    }

    def compute_f1(threshold: float) -> float:
        _, fp, fn, tp = compute_confusion_matrix(splits["train"], threshold)
        return 2 * tp / (2 * tp + fp + fn)

    _, best_threshold = max(
        (compute_f1(p), p) for p in set(splits["train"]["probability"].round(9))
    )
    summary_df = scoring.tune_decision_threshold(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    assert {row[:2]: list(row[2:7]) for row in summary_df.collect()} == {
        (setting, split): [threshold, *compute_confusion_matrix(split_pdf, threshold)]
        for setting, threshold in (("tuned", best_threshold), ("configured", 0.4))
        for split, split_pdf in splits.items()
    }
    model_path = str(tmp_path / scoring.TUNED_MODEL)
    override_settings = DEFAULTS.override(model={"threshold": 0.4})
    tuned_model = DropoutModel.load(spark, model_path)
    assert tuned_model.linear == JobContext(spark, sample_dir).model.linear
    assert tuned_model.settings.model.flag_from == best_threshold
    assert (
        DropoutModel.load(spark, model_path, override_settings).settings.model.flag_from
        == 0.4
        != best_threshold
    )


def test_falls_back_to_configured_threshold_without_training_rows(spark, empty_dir):
    summary_rows = scoring.tune_decision_threshold(spark, empty_dir).collect()
    assert [row[2:] for row in summary_rows] == [
        (0.4, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)
    ] * 4
