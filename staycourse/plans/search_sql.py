"""Brute-force DuckDB reference queries for the search jobs, intended for small tables."""

from staycourse.plans.courses_sql import COURSE_KEY_SQL, COURSE_FEATURES, COURSE_ID
from staycourse.plans.embeddings_sql import COURSE_EMBEDDINGS

STORE_CTE = f"""
store AS (
    SELECT {COURSE_ID} AS course_id, features.*, embedding
    FROM ({COURSE_FEATURES}) features JOIN ({COURSE_EMBEDDINGS}) USING ({COURSE_KEY_SQL}))
"""


def cosine(a: str, b: str) -> str:
    """Build SQL for the cosine similarity of two lists, yielding 0 if either is a zero vector."""
    norm_product = f"sqrt(list_dot_product({a}, {a}) * list_dot_product({b}, {b}))"
    return f"coalesce(list_dot_product({a}, {b}) / nullif({norm_product}, 0), 0)"


def _all_finite_sql(vector: str) -> str:
    return f"len([x FOR x IN {vector} IF isfinite(x)]) = len({vector})"


_COURSE_PAIRS = f"""
WITH {STORE_CTE}
SELECT q.course_id AS query_id, q.dropout_rate AS query_dropout_rate, hit.* EXCLUDE (embedding),
       {cosine("q.embedding", "hit.embedding")} AS score,
       row_number() OVER (PARTITION BY q.course_id
                          ORDER BY round(score, 9) DESC, hit.course_id)::int AS rank
FROM store q, store hit
"""

SIMILAR_COURSES = f"""
SELECT query_id, rank, course_id, score, num_students, dropout_rate, avg_dropout_day, avg_score
FROM ({_COURSE_PAIRS}) WHERE rank <= 5
"""

HIGH_DROPOUT_NEIGHBOURS = f"""
SELECT query_id, query_dropout_rate, rank, course_id, score, dropout_rate
FROM ({_COURSE_PAIRS}) WHERE query_dropout_rate > 0.3 AND rank <= 3
"""

_VALID_QUERY_VECTOR = f"""
if(len(query_vector) = 394 AND {_all_finite_sql("query_vector")}, query_vector::double[], NULL)
"""


def _search_hits_sql(
    query_expr: str, score_expr: str, alias: str = "score", direction: str = "DESC"
) -> str:
    return f"""
    WITH {STORE_CTE},
    queries AS (
        SELECT DISTINCT request_id, coalesce(k, 10) AS k, {query_expr} AS query
        FROM search_requests LEFT JOIN store USING (course_id))
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY round({score_expr}, 9) {direction}, course_id)::int AS rank,
           course_id, {score_expr} AS {alias}
    FROM queries, store WHERE query IS NOT NULL QUALIFY rank <= k"""


COSINE_HITS = _search_hits_sql(_VALID_QUERY_VECTOR, cosine("query", "embedding"))

EUCLIDEAN_HITS = _search_hits_sql(
    _VALID_QUERY_VECTOR, "list_distance(query, embedding)", "distance", "ASC"
)

DOT_PRODUCT_HITS = _search_hits_sql(
    _VALID_QUERY_VECTOR, "list_dot_product(query, embedding)"
)

HITS_BY_VECTOR_OR_ID = _search_hits_sql(
    f"coalesce({_VALID_QUERY_VECTOR}, embedding)", cosine("query", "embedding")
)

COURSE_LOOKUP = f"""
WITH {STORE_CTE}
SELECT request_id, course_id, embedding IS NOT NULL AS found, store.* EXCLUDE (course_id)
FROM (SELECT DISTINCT request_id, course_id FROM search_requests WHERE course_id IS NOT NULL)
LEFT JOIN store USING (course_id)
"""

VECTOR_NEIGHBOURS = f"""
WITH usable AS (
    SELECT vec_id, embedding::double[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND {_all_finite_sql("embedding")})
SELECT a.vec_id,
       row_number() OVER (PARTITION BY a.vec_id
                          ORDER BY round({cosine("a.v", "b.v")}, 9) DESC, b.vec_id)::int AS rank,
       b.vec_id AS neighbour_id, {cosine("a.v", "b.v")} AS score
FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id != b.vec_id QUALIFY rank <= 10
"""
