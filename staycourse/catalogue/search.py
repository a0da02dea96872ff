"""Similarity search and ID lookups over course vectors.

`courses` is a DataFrame with `course_id` and a vector column, such as `CourseStore.vectors`. Ties
in score are broken by `course_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.vectors import is_valid_vector
from staycourse.operators.lookup import LookupTable
from staycourse.operators.neighbours import VectorSearch, vector_search
from staycourse.operators.ranking import top_k
from staycourse.operators.sizing import vector_limit
from staycourse.session import spread

DEFAULT_TOP_K = 10


def course_search(
    courses: DataFrame,
    vector: str,
    metric: str = "cosine",
    details: Sequence[str] = (),
    approximate: bool = False,
) -> VectorSearch:
    """Build a course search index. Hits include the `details` columns to avoid a skewed join."""
    items = courses.selectExpr("course_id", *details, f"{vector} AS vector")
    return vector_search(items, ["course_id"], metric, approximate)


def find_similar_courses(
    search: VectorSearch,
    courses: DataFrame,
    vector: str,
    k: int,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` hits for each course, keyed by `query_id`; a course may match itself."""
    queries = courses.selectExpr(
        "course_id AS query_id", *keep_columns, f"{vector} AS vector"
    )
    return search.nearest(spread(queries, "query_id"), k)


def vector_error_expr(width: int | None) -> str:
    """Return a SQL expression for the validation error of `query_vector`, null if it is valid."""
    return f"""
        CASE WHEN {is_valid_vector("query_vector", width)} THEN NULL
             WHEN query_vector IS NULL THEN 'no_vector'
             WHEN size(query_vector) = 0 OR {is_valid_vector("query_vector")} THEN 'wrong_length'
             ELSE 'not_finite'
        END"""


def unusable_requests(requests: DataFrame, width: int | None) -> DataFrame:
    """Return the distinct `request_id` and `reason` pairs of requests with an invalid vector."""
    errors = requests.selectExpr("request_id", f"{vector_error_expr(width)} AS reason")
    return errors.filter("reason IS NOT NULL").distinct()


def get_valid_vector_queries(requests: DataFrame, width: int | None) -> DataFrame:
    """Return the requests with a valid query vector, deduplicating retries by `request_id`."""
    valid_requests = requests.filter(is_valid_vector("query_vector", width))
    deduplicated = top_k(valid_requests, ["request_id"], ["requested_at"], 1)
    return deduplicated.selectExpr("request_id", "k", "query_vector AS vector")


def run_search_requests(
    search: VectorSearch, queries: DataFrame, *, already_spread: bool = False
) -> DataFrame:
    """Return the top `k` hits for each query, given `request_id`, `vector` and a nullable `k`.

    Set `already_spread` to skip repartitioning if the queries are evenly distributed over all cores.
    """
    search_queries = queries.select("request_id", "k", "vector")
    if not already_spread:
        search_queries = spread(search_queries, "request_id")
    hits = search.nearest(search_queries, f"coalesce(k, {DEFAULT_TOP_K})")
    return hits.select("request_id", "rank", "course_id", "score")


def by_course_id(courses: DataFrame) -> LookupTable:
    """Build a lookup table of courses and their vectors, with `course_id` as the join key."""
    return LookupTable(courses, "course_id", limit=vector_limit(courses.sparkSession))


def lookup_courses(requests: DataFrame, courses: DataFrame) -> DataFrame:
    """Left-join requests that have a `course_id` to the courses, flagging matches as `found`."""
    id_requests = (
        requests.filter("course_id IS NOT NULL")
        .select("request_id", "course_id")
        .distinct()
    )
    course_lookup = by_course_id(courses.withColumn("found", F.lit(True)))
    return course_lookup.join(id_requests, "left").selectExpr(
        "request_id",
        "course_id",
        "found IS NOT NULL AS found",
        *courses.drop("course_id").columns,
    )
