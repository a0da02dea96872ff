"""Vector search jobs over course embeddings or a user-supplied embeddings table.

Jobs that accept `store_path` search the course store saved at that path. If it is omitted, they
use the store in the output directory, building it first if it is missing or stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.catalogue import search
from staycourse.functions.sql import double
from staycourse.functions.vectors import is_valid_vector
from staycourse.operators.neighbours import nearest_others
from staycourse.plans.run import JobContext
from staycourse.session import run_concurrently
from staycourse.settings import DEFAULTS, Settings
from staycourse.sources.dataset import Dataset


def similar_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    store_path: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Return each course's `k` most similar courses in the saved store, with their statistics."""
    store = JobContext(
        spark, data_dir, settings, output_dir, store_path=store_path
    ).store
    detail_cols = ["num_students", "dropout_rate", "avg_dropout_day", "avg_score"]
    vectors_with_metadata = store.vectors.join(store.metadata, "course_id", "left")
    searcher = search.course_search(
        vectors_with_metadata, "unit_vector", details=detail_cols
    )
    hits = search.find_similar_courses(searcher, store.vectors, "unit_vector", k)
    return hits.select("query_id", "rank", "course_id", "score", *detail_cols)


def high_dropout_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    above: float = 0.3,
    k: int = 3,
) -> DataFrame:
    """Return each high-dropout course's `k` most similar courses, with their dropout rates."""
    embeddings = JobContext(spark, data_dir, settings).embeddings
    searcher = search.course_search(embeddings, "embedding", details=["dropout_rate"])
    high_dropout_courses = embeddings.filter(f"dropout_rate > {double(above)}")
    passthrough_exprs = ["dropout_rate AS query_dropout_rate"]
    hits = search.find_similar_courses(
        searcher, high_dropout_courses, "embedding", k, passthrough_exprs
    )
    return hits.select(
        "query_id", "query_dropout_rate", "rank", "course_id", "score", "dropout_rate"
    )


def approx_similar_courses(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS, k: int = 10
) -> DataFrame:
    """Find each course's approximate nearest neighbours in a subset of the other courses."""
    embeddings = JobContext(spark, data_dir, settings).embedded()
    course_vectors = embeddings.selectExpr(
        "course_id AS query_id", "embedding AS vector"
    )
    hits = nearest_others(
        course_vectors, {"query_id": "course_id"}, k, approximate=True
    )
    return hits.select("query_id", "rank", "course_id", "score")


def search_course_store(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Run vector queries on the saved store by cosine similarity and quarantine invalid ones."""
    ctx = JobContext(spark, data_dir, settings, output_dir, store_path=store_path)
    store, requests = run_concurrently(
        spark, lambda: ctx.store, lambda: ctx.data["search_requests"]
    )
    searcher = search.course_search(store.vectors, "unit_vector")
    invalid_requests = search.unusable_requests(requests, searcher.width)
    ctx.workspace.table("unusable_requests").replace(invalid_requests)
    return search.run_search_requests(
        searcher, search.get_valid_vector_queries(requests, searcher.width)
    )


def euclidean_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run vector queries on the raw course embeddings, ranking by Euclidean distance."""
    hits = _search_raw_embeddings(JobContext(spark, data_dir, settings), "euclidean")
    return hits.withColumnRenamed("score", "distance")


def dot_product_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run vector queries on the raw course embeddings, ranking by descending dot product."""
    return _search_raw_embeddings(JobContext(spark, data_dir, settings), "dot_product")


def course_lookup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the statistics and raw embedding of each requested course ID; flag unknown IDs."""
    ctx = JobContext(spark, data_dir, settings)
    return search.lookup_courses(ctx.data["search_requests"], ctx.embeddings)


def vector_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, metric: str = "cosine"
) -> DataFrame:
    """Find the `k` nearest other vectors of equal dimension for each valid `embeddings` row."""
    valid_embeddings = Dataset(spark, data_dir)["embeddings"].filter(
        is_valid_vector("embedding")
    )
    vectors = valid_embeddings.selectExpr("vec_id", "embedding AS vector")
    hits = nearest_others(vectors, {"vec_id": "neighbour_id"}, k, metric)
    return hits.select("vec_id", "rank", "neighbour_id", "score")


def _search_raw_embeddings(ctx: JobContext, metric: str) -> DataFrame:
    searcher = search.course_search(ctx.embeddings, "embedding", metric)
    queries = search.get_valid_vector_queries(
        ctx.data["search_requests"], searcher.width
    )
    return search.run_search_requests(searcher, queries)
