"""Pipeline stages shared across jobs, each computed at most once per run."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staycourse.catalogue.embeddings import embed_courses, fit_course_scaling
from staycourse.catalogue.store import CourseStore
from staycourse.catalogue.text import TextEncoder, build_text_encoder
from staycourse.dropout.inputs import get_feature_sources
from staycourse.dropout.model import DropoutModel
from staycourse.features.courses import COURSE_SOURCES, course_features
from staycourse.functions.college import COURSE_ID_EXPR, in_train_presentations
from staycourse.operators.scaling import Scaling
from staycourse.recommender.early_clicks import EarlyClicks
from staycourse.recommender.profiles import course_usage
from staycourse.session import materialise, run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.commits import CommitLog
from staycourse.sources.dataset import Dataset
from staycourse.sources.workspace import Workspace

MODEL = "dropout_model"
PREDICTIONS = "predictions"
STORE = "course_store"


class JobContext:
    """Inputs, settings and output directory for a single job run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        output_dir: str | None = None,
        model_path: str | None = None,
        store_path: str | None = None,
        encoder: TextEncoder | None = None,
    ) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.settings = settings
        self.workspace = Workspace(spark, output_dir)
        self.model_path = model_path
        self.store_path = store_path
        self._own_encoder = encoder
        self._early_clicks: dict[int, EarlyClicks] = {}

    def fingerprint(
        self, source_tables: Sequence[str], *parameters: object
    ) -> str | None:
        """Hash an output's inputs, or return None in a new workspace, which has nothing to reuse."""
        if self.workspace.is_new:
            return None
        serialised_inputs = repr((self.data.fingerprint(source_tables), parameters))
        return hashlib.sha256(serialised_inputs.encode()).hexdigest()

    def can_reuse(self, output_name: str, fingerprint: str | None) -> bool:
        """Return whether reuse is enabled and the output was committed with this fingerprint."""
        if fingerprint is None or not self.settings.reuse_outputs:
            return False
        commit_metadata = CommitLog(
            self.spark, self.workspace.path(output_name)
        ).notes()
        return commit_metadata.get("fingerprint") == fingerprint

    def inputs(
        self, model: DropoutModel | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Prepare the input features for `model`, or for a new model with this run's settings."""
        model = model or DropoutModel(self.settings)
        feature_settings = model.settings.features
        early_clicks = self._early_clicks.get(feature_settings.cutoff_day)
        click_features_df = early_clicks.features() if early_clicks else None
        return model.prepare(
            self.data.open(*get_feature_sources(feature_settings)),
            keep,
            click_features_df,
        )

    def early_clicks(self, cutoff_day: int) -> EarlyClicks:
        """Aggregate and cache the first weeks of the click log; later `inputs` calls reuse it."""
        if cutoff_day not in self._early_clicks:
            click_summary = EarlyClicks(
                self.data["student_vle"], cutoff_day, self.settings
            )
            self._early_clicks[cutoff_day] = click_summary
        return self._early_clicks[cutoff_day]

    @cached_property
    def model_fingerprint(self) -> str | None:
        """The fingerprint of the model that this run's data and settings would train."""
        settings = self.settings
        source_tables = get_feature_sources(settings.features)
        return self.fingerprint(
            source_tables, settings.features, settings.split, settings.model
        )

    @cached_property
    def model(self) -> DropoutModel:
        """The dropout model, loaded from `model_path` if set, otherwise from `saved_model`."""
        if self.model_path:
            return DropoutModel.load(self.spark, self.model_path, self.settings)
        if "saved_model" not in self.data:
            raise FileNotFoundError(
                f"no model_path and no saved_model in {self.data.folder}"
            )
        self.data.open("saved_model", *get_feature_sources(self.settings.features))
        return DropoutModel.from_weights(self.data["saved_model"], self.settings)

    def scored(self, keep: Sequence[str] = ()) -> DataFrame:
        """Score all enrolments with the saved model, retaining the feature columns in `keep`."""
        return self.model.predict(self.inputs(self.model, keep)).drop("features")

    @cached_property
    def predictions(self) -> DataFrame:
        """The output of `scored`, persisted as a table."""
        return self.store_predictions(self.scored)

    def store_predictions(self, score_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored predictions if reusable, otherwise overwrite them using `score_fn`."""
        model = self.model
        table = self.workspace.table(PREDICTIONS)
        model_key = (
            model.settings.features,
            model.settings.model,
            model.linear,
            model.loaded_from,
        )
        fingerprint = self.fingerprint(
            get_feature_sources(model.settings.features), model_key
        )
        if self.can_reuse(PREDICTIONS, fingerprint):
            return table.read()
        return table.replace(score_fn(), fingerprint)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The listed courses that have enrolments, with `course_id`, student count and duration."""
        data = self.data.open("courses", "student_info")
        courses_df = course_features(data, ["duration_days", "num_students"])
        return materialise(courses_df.selectExpr("*", f"{COURSE_ID_EXPR} AS course_id"))

    @cached_property
    def usage(self) -> DataFrame:
        """Early interactions aggregated per student and catalogue course."""
        clicks_df = self.data["student_vle"]
        return materialise(
            course_usage(clicks_df, self.catalogue, self.settings.profile)
        )

    @cached_property
    def courses(self) -> DataFrame:
        """The materialised course features."""
        return materialise(course_features(self.data.open(*COURSE_SOURCES)))

    @cached_property
    def encoder(self) -> TextEncoder:
        """The caller-supplied text encoder, falling back to the configured one."""
        return self._own_encoder or build_text_encoder(
            self.data, self.settings.embedding
        )

    @cached_property
    def course_scaling(self) -> Scaling:
        """The scaling parameters for the course statistics, fitted on all courses."""
        return fit_course_scaling(self.courses, self.settings.embedding)

    def embedded(self) -> DataFrame:
        """Return the course features with embeddings, unmaterialised and meant for a single use."""
        encoder, scaling = run_concurrently(
            self.spark, lambda: self.encoder, lambda: self.course_scaling
        )
        return embed_courses(self.courses, encoder, scaling, self.settings.embedding)

    @cached_property
    def embeddings(self) -> DataFrame:
        """The output of `embedded` without `description`, materialised for reuse."""
        return materialise(self.embedded().drop("description"))

    @cached_property
    def store_fingerprint(self) -> str | None:
        """The course store's fingerprint; None with a custom encoder, which has no fingerprint."""
        if self._own_encoder:
            return None
        encoder_tables = (
            ["token_vectors"]
            if self.settings.embedding.encoder == "token_vectors"
            else []
        )
        return self.fingerprint(
            [*COURSE_SOURCES, *encoder_tables], self.settings.embedding
        )

    @cached_property
    def store(self) -> CourseStore:
        """The course store at `store_path` if set, otherwise an up-to-date one in the workspace.

        A stale store is rebuilt, unless it is incremental, in which case new courses are appended.
        """
        if self.store_path:
            return CourseStore.load(self.spark, self.store_path)
        path = self.workspace.path(STORE)
        if self.can_reuse(STORE, self.store_fingerprint):
            return CourseStore.load(self.spark, path)
        store_exists = CourseStore.exists(self.spark, path)
        if store_exists and CourseStore.load(self.spark, path).scaled_by is not None:
            return self.extended_store()
        store = CourseStore().build(
            self.embedded(), self.course_scaling, self.settings.embedding
        )
        return store.save(path, self.store_fingerprint)

    def extended_store(self) -> CourseStore:
        """Load or build the workspace's store of training presentations and add all other courses."""
        path = self.workspace.path(STORE)
        embedding_settings = self.settings.embedding
        train_presentations = tuple(sorted(self.settings.split.train_presentations))
        encoder, courses_df = run_concurrently(
            self.spark, lambda: self.encoder, lambda: self.courses
        )
        if not CourseStore.exists(self.spark, path):
            train_courses_df = courses_df.filter(
                in_train_presentations(self.settings.split)
            )
            scaling = fit_course_scaling(
                courses_df if train_courses_df.isEmpty() else train_courses_df,
                embedding_settings,
            )
            embedded_df = embed_courses(
                train_courses_df, encoder, scaling, embedding_settings
            )
            CourseStore().build(
                embedded_df, scaling, embedding_settings, train_presentations
            ).save(path)
        saved_store = CourseStore.load(self.spark, path)
        if (saved_store.scaled_by, saved_store.settings) != (
            train_presentations,
            embedding_settings,
        ):
            raise ValueError(
                f"the store at {path} was not built from {', '.join(train_presentations)} with these"
                " embedding settings, so it cannot be extended; use another output folder"
            )
        return CourseStore.extend(path, courses_df, encoder, self.store_fingerprint)
