"""Point-in-time backtest of the recommender as of the held-out presentation's cut-off day.

Training presentations are treated as complete, so all their data is available. Held-out courses
expose only their assessment plan, plus enrolments and activity up to the cut-off day. To avoid
leakage, outcome-dependent features come from earlier presentations of the same module.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from staycourse.catalogue.embeddings import embed_courses, fit_course_scaling
from staycourse.catalogue.text import TextEncoder
from staycourse.dropout.model import DropoutModel
from staycourse.dropout.risk import student_risk
from staycourse.features.courses import COURSE_SOURCES, course_features
from staycourse.functions.college import in_test_presentations, in_train_presentations
from staycourse.functions.sql import to_columns, text
from staycourse.operators.frames import union_all
from staycourse.operators.lookup import LookupTable
from staycourse.recommender.cold_start import popular_lists
from staycourse.recommender.evaluation import ranking_metrics, relevant_courses
from staycourse.recommender.lists import Recommender
from staycourse.recommender.profiles import course_usage
from staycourse.recommender.quality import (
    course_outcomes,
    with_eligibility,
    with_retention,
)
from staycourse.schemas import ENROLMENT_KEY, Tables
from staycourse.session import materialise, materialise_all, run_concurrently
from staycourse.settings import Settings

_MODULE_KEY = ["code_module"]
_OUTCOME_COLUMNS = (
    "dropout_rate",
    "avg_clicks",
    "num_resources",
    "avg_score",
    "avg_dropout_day",
)


def build_point_in_time_recommender(
    tables: Tables, encoder: TextEncoder, settings: Settings
) -> Recommender:
    """Build a recommender of held-out courses for their students registered on the cut-off day."""
    train_filter = in_train_presentations(settings.split)
    test_filter = in_test_presentations(settings.split)
    as_of_tables = _exclude_future_enrolments(tables, settings)
    enrolments = as_of_tables["student_info"]
    scored, courses = run_concurrently(
        enrolments.sparkSession,
        partial(_score_point_in_time, as_of_tables, settings),
        partial(_embed_courses_point_in_time, as_of_tables, encoder, settings),
    )
    outcomes = course_outcomes(
        scored.filter(train_filter),
        enrolments.filter(train_filter),
        settings,
        _MODULE_KEY,
    )
    courses_with_retention = with_retention(
        courses.drop("embedding"), outcomes, settings.quality, _MODULE_KEY
    )
    early_clicks = as_of_tables["student_vle"].filter(
        f"date <= {settings.features.cutoff_day}"
    )
    offered_courses, usage = materialise_all(
        with_eligibility(courses_with_retention.filter(test_filter), settings.quality),
        course_usage(early_clicks, courses, settings.profile),
    )
    students = student_risk(scored.filter(test_filter), settings.risk)
    return Recommender(students, offered_courses, courses, usage, enrolments, settings)


def compare_strategies(recommender: Recommender, clicks: DataFrame) -> DataFrame:
    """Compute ranking metrics for the risk-aware, similarity and popularity strategies."""
    settings = recommender.settings
    list_size = settings.recommender.list_size
    similarity_recommender = replace(
        recommender, settings=settings.override(recommender={"reranking": False})
    )
    test_clicks = clicks.filter(in_test_presentations(settings.split))
    candidates, relevant = run_concurrently(
        clicks.sparkSession,
        lambda: materialise(recommender.candidates()),
        partial(materialise, relevant_courses(test_clicks, settings)),
    )
    strategies = {
        "risk_aware": recommender.recommend(candidates),
        "similarity": similarity_recommender.recommend(candidates),
        "popularity": popular_lists(
            recommender.students, recommender.offered, list_size
        ),
    }
    return union_all(
        ranking_metrics(recommendations, relevant, list_size).selectExpr(
            f"{text(name)} AS strategy", "*"
        )
        for name, recommendations in strategies.items()
    )


def _exclude_future_enrolments(tables: Tables, settings: Settings) -> Tables:
    """Filter out later presentations and held-out enrolments registered after the cut-off day."""
    test_filter = in_test_presentations(settings.split)
    train_or_test_filter = f"{in_train_presentations(settings.split)} OR {test_filter}"
    table_names = [
        *COURSE_SOURCES,
        *(["vle"] if settings.features.activity_types else []),
    ]
    as_of_tables = {
        name: tables[name].filter(
            train_or_test_filter
            if "code_presentation" in tables[name].columns
            else "true"
        )
        for name in table_names
    }
    late_filter = (
        f"{test_filter} AND date_registration > {settings.features.cutoff_day}"
    )
    late_enrolments = (
        as_of_tables["student_registration"].filter(late_filter).select(*ENROLMENT_KEY)
    )
    late_lookup = LookupTable(late_enrolments, *ENROLMENT_KEY)
    for name in ("student_info", "student_vle"):
        as_of_tables[name] = late_lookup.join(as_of_tables[name], "left_anti")
    return as_of_tables


def _score_point_in_time(tables: Tables, settings: Settings) -> DataFrame:
    """Score dropout risk with encoding, scaling and weights fitted only on past presentations."""
    train_filter = in_train_presentations(settings.split)
    model = DropoutModel(settings.override(features={"strict_cutoff": True}))
    model.learn_categories(tables["student_info"].filter(train_filter))
    inputs = materialise(model.prepare(tables))
    return materialise(
        model.fit(inputs.filter(train_filter)).predict(inputs).drop("features")
    )


def _embed_courses_point_in_time(
    tables: Tables, encoder: TextEncoder, settings: Settings
) -> DataFrame:
    """Embed courses, imputing held-out outcomes from past module means, or else overall means."""
    courses = materialise(course_features(tables))
    train_courses = courses.filter(in_train_presentations(settings.split))
    mean_exprs = to_columns(
        *(f"coalesce(avg({name}), 0D) AS {name}" for name in _OUTCOME_COLUMNS)
    )
    imputed_test_courses = (
        courses.filter(in_test_presentations(settings.split))
        .drop(*_OUTCOME_COLUMNS)
        .join(train_courses.groupBy(*_MODULE_KEY).agg(*mean_exprs), _MODULE_KEY, "left")
        .fillna(train_courses.agg(*mean_exprs).first().asDict())
    )
    scaling = fit_course_scaling(train_courses, settings.embedding)
    all_courses = materialise(train_courses.unionByName(imputed_test_courses))
    return materialise(embed_courses(all_courses, encoder, scaling, settings.embedding))
