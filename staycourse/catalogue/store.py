"""The course vector store: unit vectors, metadata and an ID-to-ordinal mapping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycourse.catalogue.embeddings import embed_courses
from staycourse.catalogue.text import TextEncoder
from staycourse.features.courses import COURSE_STATISTICS
from staycourse.functions.numbers import rounded_sort_key
from staycourse.functions.sql import double_array_literal
from staycourse.functions.vectors import dot_product, unit_vector, l2_norm
from staycourse.operators.ranking import with_shuffled_index
from staycourse.operators.scaling import Scaling
from staycourse.schemas import COURSE_KEY
from staycourse.session import materialise, run_concurrently
from staycourse.settings import DEFAULTS, EmbeddingSettings
from staycourse.sources.commits import CommitLog

_FORMATS = {"vectors": "parquet", "metadata": "parquet", "id_map": "json"}
_COMPRESSION = {"parquet": "snappy", "json": "none"}
# These encoders depend on the whole catalogue, so adding a course would change the other vectors.
_CATALOGUE_WIDE_ENCODERS = ("tfidf", "onehot")


class CourseStore:
    """Three tables keyed by `course_id` that are saved and loaded together.

    Each vector is stored with its course ID, so nothing depends on row order.
    """

    def __init__(self) -> None:
        self._parts: dict[str, DataFrame] = {}
        self._recipe: dict[str, Any] = {}

    @property
    def vectors(self) -> DataFrame:
        """`course_id`, `unit_vector` and `length`, the L2 norm of the original embedding."""
        return self._part("vectors")

    @property
    def metadata(self) -> DataFrame:
        """`course_id`, the course key and the unscaled course statistics."""
        return self._part("metadata")

    @property
    def id_map(self) -> DataFrame:
        """`course_id` and a contiguous, zero-based `ordinal`."""
        return self._part("id_map")

    @property
    def scaled_by(self) -> tuple[str, ...] | None:
        """The presentations used to fit the scaler, if the store is built for incremental loads."""
        presentations = self._recipe.get("scaled_by")
        return None if presentations is None else tuple(presentations)

    @property
    def settings(self) -> EmbeddingSettings:
        """The settings used to embed the courses."""
        return DEFAULTS.override(embedding=self._recipe["settings"]).embedding

    def entries(self) -> DataFrame:
        """Return the ordinal, metadata and unit vector of each course."""
        indexed_metadata = self.id_map.join(self.metadata, "course_id")
        return self.vectors.join(indexed_metadata, "course_id", "left").select(
            *indexed_metadata.columns, "unit_vector"
        )

    def embeddings(self) -> DataFrame:
        """Return `course_id` and the un-normalised `embedding` of each course."""
        embedding_expr = "transform(unit_vector, x -> x * length) AS embedding"
        return self.vectors.selectExpr("course_id", embedding_expr)

    def course(self, course_id: str) -> Row:
        """Return the metadata of one course."""
        return _get_course_row(self.metadata, course_id)

    def embedding(self, course_id: str) -> list[float]:
        """Return the un-normalised embedding of one course."""
        return _get_course_row(self.embeddings(), course_id).embedding

    def search(self, query: Sequence[float], k: int = 10) -> DataFrame:
        """Return the top `k` courses for one vector, by descending cosine similarity (`score`).

        This is a single scan. For a table of queries, use `course_search`.
        """
        norm = math.hypot(*query) or 1.0
        cosine = dot_product(
            "unit_vector", double_array_literal(value / norm for value in query)
        )
        score = f"coalesce({cosine}, raise_error('the query has another width than the store'))"
        scored = self.vectors.selectExpr("course_id", f"{score} AS score")
        return scored.orderBy(
            F.expr(rounded_sort_key("score")).desc(), "course_id"
        ).limit(k)

    def build(
        self,
        embeddings: DataFrame,
        scaling: Scaling,
        settings: EmbeddingSettings,
        scaled_by: Sequence[str] | None = None,
    ) -> CourseStore:
        """Populate the store from `embed_courses` output, recording the scaling and settings."""
        self._parts = _split_into_tables(embeddings, first_ordinal=0)
        self._recipe = {
            "scaling": asdict(scaling),
            "settings": asdict(settings),
            "scaled_by": scaled_by,
        }
        return self

    def save(self, path: str, fingerprint: str | None = None) -> CourseStore:
        """Overwrite the store at `path` with this one and return it reloaded."""
        self._commit(path, full=True, fingerprint=fingerprint)
        return self.load(self.vectors.sparkSession, path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a saved store exists at `path`."""
        return bool(CommitLog(spark, path).live())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CourseStore:
        """Load the store saved at `path`."""
        commit_log = CommitLog(spark, path)
        commits = commit_log.live()
        commit_metadata = commit_log.notes()
        if not commits:
            raise FileNotFoundError(
                f"no course store is saved at {path}; build one first"
            )
        store = cls()
        store._recipe = commit_metadata["recipe"]
        for name, file_format in _FORMATS.items():
            paths = [f"{commit.path}/{name}" for commit in commits]
            schema = StructType.fromJson(commit_metadata["schemas"][name])
            store._parts[name] = spark.read.load(paths, file_format, schema)
        return store

    @classmethod
    def extend(
        cls,
        path: str,
        courses: DataFrame,
        encoder: TextEncoder,
        fingerprint: str | None = None,
    ) -> CourseStore:
        """Embed and append the courses missing from a saved store, and return it reloaded.

        New courses reuse the stored scaling and get the next ordinals. No stored file is
        rewritten, so existing vectors and ordinals cannot change.
        """
        store = cls.load(courses.sparkSession, path)
        settings = store.settings
        if settings.encoder in _CATALOGUE_WIDE_ENCODERS:
            raise ValueError(
                f"a store encoded with {settings.encoder} must be rebuilt to grow"
            )
        new_courses = materialise(courses.join(store.metadata, COURSE_KEY, "left_anti"))
        if new_courses.isEmpty():
            return store
        embeddings = embed_courses(
            new_courses, encoder, Scaling(**store._recipe["scaling"]), settings
        )
        store._parts = _split_into_tables(
            embeddings, first_ordinal=store.metadata.count()
        )
        store._commit(path, full=False, fingerprint=fingerprint)
        return cls.load(courses.sparkSession, path)

    def _part(self, name: str) -> DataFrame:
        if not self._parts:
            raise RuntimeError("the course store is empty; build or load it first")
        return self._parts[name]

    def _commit(self, path: str, full: bool, fingerprint: str | None = None) -> None:
        spark = self.vectors.sparkSession

        def write_table(commit_dir: str, name: str) -> None:
            writer = self._parts[name].write.option(
                "compression", _COMPRESSION[_FORMATS[name]]
            )
            writer.save(f"{commit_dir}/{name}", _FORMATS[name])

        def write_all_tables(commit_dir: str) -> None:
            run_concurrently(
                spark, *(partial(write_table, commit_dir, name) for name in _FORMATS)
            )

        schemas = {
            name: table.schema.jsonValue() for name, table in self._parts.items()
        }
        commit_metadata = {
            "recipe": self._recipe,
            "schemas": schemas,
            "fingerprint": fingerprint,
        }
        CommitLog(spark, path).commit(
            write_all_tables, full=full, notes=commit_metadata
        )


def _get_course_row(courses: DataFrame, course_id: str) -> Row:
    row = courses.filter(F.col("course_id") == course_id).first()
    if row is None:
        raise ValueError(f"course {course_id!r} is not in the store")
    return row


def _split_into_tables(
    embeddings: DataFrame, first_ordinal: int
) -> dict[str, DataFrame]:
    ordinals = with_shuffled_index(embeddings.select("course_id"), ["course_id"])
    return {
        "vectors": embeddings.selectExpr(
            "course_id",
            f"{unit_vector('embedding')} AS unit_vector",
            f"{l2_norm('embedding')} AS length",
        ),
        "metadata": embeddings.select("course_id", *COURSE_KEY, *COURSE_STATISTICS),
        "id_map": ordinals.selectExpr(
            "course_id", f"ordinal + {first_ordinal} AS ordinal"
        ),
    }
