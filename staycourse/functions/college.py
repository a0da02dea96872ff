"""Business definitions shared by all jobs: ids, labels, ages, weeks, risk bands and splits."""

from __future__ import annotations

from staycourse.functions.sql import double, is_in, text
from staycourse.settings import RiskSettings, SplitSettings

COURSE_ID_EXPR = "concat(code_module, '-', code_presentation)"
IS_WITHDRAWN_EXPR = "(final_result <=> 'Withdrawn')"
LABEL_EXPR = f"int({IS_WITHDRAWN_EXPR})"

# Representative age in years for each band, and the default for unknown or missing bands.
AGE_BY_BAND = {"0-35": 25, "35-55": 45, "55<=": 60}
DEFAULT_AGE = 35


def age_from_band(band: str) -> str:
    """Map an age band to its representative age."""
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN {age}" for name, age in AGE_BY_BAND.items()
    )
    return f"CASE {band} {when_clauses} ELSE {DEFAULT_AGE} END"


def week_from_day(day: str) -> str:
    """Convert a course day to a week number: days 0 to 6 are week 0 and day -1 is week -1."""
    return f"int(floor({day} / 7))"


def risk_band(probability: str, risk_settings: RiskSettings) -> str:
    """Bucket a dropout probability as 'low', 'medium' or 'high'."""
    return (
        f"CASE WHEN {probability} >= {double(risk_settings.high_from)} THEN 'high' "
        f"WHEN {probability} >= {double(risk_settings.medium_from)} THEN 'medium' ELSE 'low' END"
    )


def in_train_presentations(split: SplitSettings) -> str:
    """Return a predicate matching rows from the training presentations."""
    return is_in("code_presentation", split.train_presentations)


def in_test_presentations(split: SplitSettings) -> str:
    """Return a predicate matching rows from the held-out test presentations."""
    return is_in("code_presentation", split.test_presentations)


def presentation_split(split: SplitSettings) -> str:
    """Assign a row to 'train', 'test' or 'unused' based on its presentation."""
    return (
        f"CASE WHEN {in_train_presentations(split)} THEN 'train' "
        f"WHEN {in_test_presentations(split)} THEN 'test' ELSE 'unused' END"
    )
