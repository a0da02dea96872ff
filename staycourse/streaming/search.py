"""Similar-course search over a stream of requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycourse.catalogue.search import (
    run_search_requests,
    by_course_id,
    course_search,
    vector_error_expr,
)
from staycourse.catalogue.store import CourseStore
from staycourse.session import materialise, run_concurrently, task_count
from staycourse.settings import StreamSettings
from staycourse.sources.tables import StoredTable
from staycourse.streaming.runner import deduplicate_stream, run_stream

_HITS_SCHEMA = "request_id bigint, rank int, course_id string, score double"
_UNSERVED_SCHEMA = "request_id bigint, course_id string, reason string"


class SearchService:
    """Serves each request once, using its query vector if valid and its course ID otherwise."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.hits = StoredTable(spark, f"{folder}/table", _HITS_SCHEMA)
        self.unserved = StoredTable(spark, f"{folder}/unserved", _UNSERVED_SCHEMA)

    def run(
        self, requests: DataFrame, store: CourseStore, settings: StreamSettings
    ) -> None:
        """Consume a stream of requests, preparing the store once for all micro-batches."""
        search, courses = run_concurrently(
            self.spark,
            partial(course_search, store.vectors, "unit_vector"),
            partial(by_course_id, store.vectors),
        )
        error_expr = f"{vector_error_expr(search.width)} AS fault"

        def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
            validated = materialise(batch_df.selectExpr("*", error_expr)).coalesce(
                task_count(self.spark)
            )
            by_vector = validated.filter("fault IS NULL").withColumnRenamed(
                "query_vector", "vector"
            )
            fallback = courses.join(
                validated.filter("fault IS NOT NULL"), "left", count_keys=True
            )
            by_id = fallback.filter("length IS NOT NULL").withColumnRenamed(
                "unit_vector", "vector"
            )
            # Deduplication already balanced the partitions, and the lookup join adds no skew.
            queries = by_vector.unionByName(by_id, allowMissingColumns=True)
            hits = run_search_requests(search, queries, already_spread=True)
            unserved = fallback.filter("length IS NULL").selectExpr(
                "request_id",
                "course_id",
                "nvl2(course_id, 'unknown_course', fault) AS reason",
            )
            run_concurrently(
                self.spark,
                partial(self.hits.append, hits, batch_id),
                partial(self.unserved.append, unserved, batch_id),
            )

        run_stream(
            deduplicate_stream(requests, ["request_id"]),
            serve_batch,
            self.folder,
            settings,
        )
