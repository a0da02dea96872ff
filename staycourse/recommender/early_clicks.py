"""Pre-aggregate the first weeks of the click log for the recommender in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycourse.features.clicks import (
    summarise_clicks,
    compute_features_from_summaries,
    merge_summaries,
)
from staycourse.functions.college import in_test_presentations
from staycourse.recommender.evaluation import relevant_courses
from staycourse.recommender.profiles import course_usage
from staycourse.session import materialise
from staycourse.settings import Settings


class EarlyClicks:
    """Click summaries bucketed at the feature, profile and evaluation window boundaries."""

    def __init__(self, clicks: DataFrame, cutoff_day: int, settings: Settings) -> None:
        self.cutoff_day = cutoff_day
        self.settings = settings
        eval_window = settings.evaluation
        boundary_days = {
            cutoff_day,
            settings.profile.last_day,
            eval_window.first_day - 1,
            eval_window.last_day,
        }
        period_expr = " + ".join(f"int(date > {day})" for day in sorted(boundary_days))
        group_exprs = [f"{period_expr} AS period", "(sum_click > 0) IS TRUE AS clicked"]
        summaries = materialise(
            summarise_clicks(clicks, max(boundary_days), group_exprs)
        )
        self._summaries = summaries.selectExpr(
            "*", "last_access AS date", "total_clicks sum_click"
        )

    def features(self) -> DataFrame:
        """Return the click features as of the cut-off day."""
        summaries = merge_summaries(
            self._summaries.filter(f"date <= {self.cutoff_day}")
        )
        return compute_features_from_summaries(summaries, self.cutoff_day)

    def usage(self, catalogue: DataFrame) -> DataFrame:
        """Return each student's early interactions with each course in `catalogue`."""
        return course_usage(
            self._summaries, catalogue, self.settings.profile, rows="num_rows"
        )

    def relevant(self) -> DataFrame:
        """Return the held-out courses that each student used in the evaluation window."""
        test_summaries = self._summaries.filter(
            in_test_presentations(self.settings.split)
        )
        return relevant_courses(test_summaries, self.settings)
