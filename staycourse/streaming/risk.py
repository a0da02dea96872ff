"""Dropout risk scores per enrolment, updated from the click stream."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from staycourse.dropout.inputs import feature_table
from staycourse.dropout.model import DropoutModel
from staycourse.features.clicks import CLICK_FEATURES
from staycourse.functions.college import risk_band
from staycourse.operators.frames import create_local_df
from staycourse.schemas import ENROLMENT_KEY, Tables
from staycourse.session import materialise
from staycourse.sources.tables import KeyedTable
from staycourse.streaming.features import running_click_features
from staycourse.streaming.runner import pin_parameters, run_stream


def maintain_risk_scores(
    clicks: DataFrame, tables: Tables, model: DropoutModel, folder: str
) -> DataFrame:
    """Maintain a table of risk scores per enrolment; all inputs except `clicks` are static.

    Every enrolment is initially scored with no clicks. Each micro-batch then rescores only the
    enrolments whose click features changed.
    """
    spark = clicks.sparkSession
    settings = model.settings
    if settings.features.activity_types:
        raise ValueError(
            "a model with activity types cannot be scored on the click stream"
        )
    pin_parameters(
        spark,
        folder,
        features=settings.features,
        weights=model.linear,
        threshold=settings.model.flag_from,
        bands=settings.risk,
    )
    model.learn_categories(tables["student_info"])
    no_click_tables = ChainMap(
        {"student_vle": create_local_df(spark, [], clicks.schema)}, tables
    )
    enrolments = KeyedTable(spark, f"{folder}/enrolments", ENROLMENT_KEY)
    enrolments.replace(feature_table(no_click_tables, settings.features))

    def score_enrolments(features: DataFrame) -> DataFrame:
        return model.predict(model.encode(features, keep=["total_clicks"])).selectExpr(
            *ENROLMENT_KEY,
            "total_clicks",
            "probability",
            "prediction",
            f"{risk_band('probability', settings.risk)} AS risk_band",
        )

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialise(batch_df)
        static_features = enrolments.matching(batch_df.select(*ENROLMENT_KEY)).drop(
            *CLICK_FEATURES
        )
        table.upsert(
            score_enrolments(static_features.join(batch_df, ENROLMENT_KEY)),
            batch_id + 1,
        )

    initial_scores = score_enrolments(enrolments.read())
    table = KeyedTable(spark, f"{folder}/table", ENROLMENT_KEY, initial_scores.schema)
    if not table.exists():
        table.upsert(initial_scores, 0)
    features = running_click_features(clicks, settings.features.cutoff_day)
    run_stream(features, rescore_batch, folder, settings.stream, "update")
    return table.read()
