"""The dropout model: prepare, fit, predict, save and load."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.dropout.inputs import (
    feature_names,
    feature_table,
    get_string_features,
    build_model_inputs,
)
from staycourse.dropout.training import fit_models
from staycourse.functions.sql import prevent_pushdown, double, is_in
from staycourse.operators.encoding import CODES_SCHEMA, CategoryEncoder
from staycourse.operators.frames import create_local_df
from staycourse.operators.logistic import LinearModel
from staycourse.operators.scaling import Scaling
from staycourse.schemas import INPUT_TABLES, Tables
from staycourse.session import run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.commits import CommitLog

CLASS_NAMES = ("Stayed", "Dropped")
INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = INPUT_TABLES["saved_model"]
_SAVED_SECTIONS = ("features", "split", "model")


class DropoutModel:
    """Logistic regression model that predicts whether an enrolment ends in withdrawal.

    The category codes, cut-off day, split and threshold are saved with the weights, so a loaded
    model produces the same probabilities in any later run.
    """

    def __init__(self, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.feature_names = feature_names(settings.features)
        self.encoder: CategoryEncoder | None = None
        self.loaded_from: str | None = None
        self._linear: LinearModel | None = None

    @property
    def linear(self) -> LinearModel:
        """The fitted scaling parameters and weights."""
        if self._linear is None:
            raise RuntimeError("the dropout model is not fitted; fit or load it first")
        return self._linear

    def prepare(
        self,
        tables: Tables,
        keep: Sequence[str] = (),
        click_features_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build model inputs for all enrolments, passing through the `keep` feature columns.

        Pass `click_features_df` to reuse click features computed for the model's cut-off day.
        """
        enrolments = tables["student_info"]
        features_df, _ = run_concurrently(
            enrolments.sparkSession,
            partial(feature_table, tables, self.settings.features, click_features_df),
            partial(self.learn_categories, enrolments),
        )
        return self.encode(features_df, keep)

    def learn_categories(self, enrolments: DataFrame) -> None:
        """Fit the category encoder on the enrolments, unless the model already has one."""
        if self.encoder is None:
            categorical_columns = get_string_features(enrolments, self.feature_names)
            self.encoder = CategoryEncoder.fit(enrolments, categorical_columns)

    def encode(self, features_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode enrolment features as model inputs."""
        if self.encoder is None:
            raise RuntimeError(
                "the dropout model has no category codes; prepare or load it first"
            )
        return build_model_inputs(features_df, self.feature_names, self.encoder, keep)

    def fit(self, inputs: DataFrame) -> DropoutModel:
        """Scale features, balance classes and fit. `inputs` should be stored or materialised."""
        models = fit_models(
            inputs.selectExpr("*", "array(0) AS models"), {0: self.settings.model}
        )
        if not models:
            raise ValueError(
                "training needs both students who withdrew and students who stayed"
            )
        self._linear = models[0]
        return self

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Add the withdrawal `probability` and two binary prediction columns.

        `prediction` is 1 at or above the model's threshold; `default_prediction` is 1 above 0.5.
        """
        probability = prevent_pushdown(self.linear.probability())
        return inputs.selectExpr("*", f"{probability} AS probability").selectExpr(
            "*",
            f"int(probability >= {double(self.settings.model.flag_from)}) AS prediction",
            "int(probability > 0.5D) AS default_prediction",
        )

    def with_threshold(self, threshold: float) -> DropoutModel:
        """Return a copy with the same weights and category codes but a new decision threshold."""
        model = copy(self)
        model.settings = self.settings.override(model={"threshold": threshold})
        return model

    def save(
        self, spark: SparkSession, path: str, fingerprint: str | None = None
    ) -> None:
        """Save the model as the latest version at `path`."""
        tables = {
            "weights": build_weights_table(
                spark, self.feature_names, self.linear
            ).coalesce(1)
        }
        if self.encoder is not None:
            tables["categories"] = self.encoder.codes

        def write_tables(directory: str) -> None:
            writes = (
                partial(df.write.parquet, f"{directory}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(spark, *writes)

        saved_settings = {
            name: asdict(getattr(self.settings, name)) for name in _SAVED_SECTIONS
        }
        metadata = {
            "settings": saved_settings,
            "features": self.feature_names,
            "fingerprint": fingerprint,
        }
        CommitLog(spark, path).commit(write_tables, full=True, notes=metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> DropoutModel:
        """Load a model written by `save`, or a `.parquet` weights table via `from_weights`.

        Saved settings override `settings`, except that an explicit threshold takes precedence.
        """
        commit_log = CommitLog(spark, path)
        versions = commit_log.live()
        if not versions:
            if commit_log.path.endswith(".parquet") and commit_log.files.exists(
                commit_log.path
            ):
                return cls.from_weights(spark.read.parquet(commit_log.path), settings)
            raise FileNotFoundError(
                f"no dropout model is saved at {path}; train one first"
            )
        latest_path = versions[-1].path
        weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{latest_path}/weights")
        saved_settings = commit_log.notes()["settings"]
        if settings.model.threshold is not None:
            del saved_settings["model"]["threshold"]
        model = cls.from_weights(weights, settings.override(**saved_settings))
        model.loaded_from = latest_path
        if commit_log.files.exists(f"{latest_path}/categories"):
            codes = spark.read.schema(CODES_SCHEMA).parquet(f"{latest_path}/categories")
            model.encoder = CategoryEncoder.from_codes(codes)
        return model

    @classmethod
    def from_weights(
        cls, weights: DataFrame, settings: Settings = DEFAULTS
    ) -> DropoutModel:
        """Build a model from a table with `feature`, `center`, `spread` and `weight` columns.

        Missing features get a weight of 0, unknown features are ignored, and a spread of 0 is
        treated as 1. The category encoder is fitted on the first enrolments passed to the model.
        """
        model = cls(settings)
        names = [*model.feature_names, INTERCEPT]
        rows = (
            weights.filter(is_in("feature", names))
            .select(*_WEIGHTS_SCHEMA.names)
            .collect()
        )
        params_by_name = {
            name: (center, spread or 1.0, weight)
            for name, center, spread, weight in rows
        }
        *feature_params, intercept_params = (
            params_by_name.get(name, (0.0, 1.0, 0.0)) for name in names
        )
        centers, spreads, coefficients = zip(*feature_params, strict=True)
        model._linear = LinearModel(
            Scaling(centers, spreads), coefficients, intercept_params[-1]
        )
        return model


def build_weights_table(
    spark: SparkSession, names: Sequence[str], model: LinearModel | None
) -> DataFrame:
    """Return the scaling and weight of each feature and the intercept; empty if `model` is None."""
    rows = []
    if model is not None:
        rows += zip(
            names,
            model.scaling.center,
            model.scaling.spread,
            model.weights,
            strict=True,
        )
        rows.append((INTERCEPT, 0.0, 1.0, model.intercept))
    return create_local_df(spark, rows, _WEIGHTS_SCHEMA)
