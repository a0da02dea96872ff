"""Brute-force DuckDB reference queries for the recommendation jobs, intended for small tables."""

from staycourse.plans.courses_sql import COURSE_KEY_SQL, COURSE_FEATURES, COURSE_ID
from staycourse.plans.embeddings_sql import CATALOGUE
from staycourse.plans.enrolments_sql import ENROLMENT_KEY_SQL, SPLIT
from staycourse.plans.scoring_sql import SCORED_ENROLMENTS, STUDENT_RISK_BANDS
from staycourse.plans.search_sql import STORE_CTE, cosine

_COURSE_USAGE = f"""
SELECT {ENROLMENT_KEY_SQL}, course_id, count(*) AS interactions, sum(sum_click) AS clicks, max(date) AS last_day
FROM student_vle JOIN ({CATALOGUE}) USING ({COURSE_KEY_SQL})
WHERE date <= 21 AND sum_click > 0 GROUP BY ALL
"""
_HAS_MIN_INTERACTIONS = "sum(interactions) OVER (PARTITION BY id_student) >= 3"


def _profiles_sql(weights_sql: str, aggregate_exprs: str) -> str:
    return f"""
    WITH {STORE_CTE}, weights AS ({weights_sql}),
    means AS (
        SELECT id_student, place, sum(weight * x) / sum(weight) AS x
        FROM weights JOIN (SELECT course_id, unnest(embedding) AS x,
                                  generate_subscripts(embedding, 1) AS place
                           FROM store) USING (course_id)
        GROUP BY ALL)
    SELECT * FROM (SELECT id_student, {aggregate_exprs} FROM weights GROUP BY id_student)
    JOIN (SELECT id_student, list(x ORDER BY place) AS profile FROM means GROUP BY ALL)
        USING (id_student)"""


STUDENT_PROFILES = _profiles_sql(
    f"SELECT *, clicks AS weight FROM ({_COURSE_USAGE}) QUALIFY {_HAS_MIN_INTERACTIONS}",
    """sum(interactions)::bigint AS num_interactions, count(*) AS num_courses,
       sum(clicks)::bigint AS total_clicks""",
)

LATEST_COURSES_PROFILES = _profiles_sql(
    f"""SELECT *, clicks AS weight,
               row_number() OVER (PARTITION BY id_student
                                  ORDER BY code_presentation DESC, last_day DESC, code_module) AS n
        FROM ({_COURSE_USAGE}) QUALIFY {_HAS_MIN_INTERACTIONS} AND n <= 3""",
    "list(course_id ORDER BY n) AS course_ids",
)

TFIDF_PROFILES = _profiles_sql(
    f"""SELECT *, if(sum(rare) OVER (PARTITION BY id_student) = 0, clicks, rare) AS weight
        FROM (SELECT *, clicks * ln(count(DISTINCT id_student) OVER ()
                                    / count(*) OVER (PARTITION BY course_id)) AS rare
              FROM ({_COURSE_USAGE}))
        QUALIFY {_HAS_MIN_INTERACTIONS}""",
    "sum(rare) AS total_weight",
)


def _most_similar_sql(top_k: int, exclusion_clause: str = "") -> str:
    return f"""
    WITH {STORE_CTE}
    SELECT id_student,
           row_number() OVER (PARTITION BY id_student
                              ORDER BY round(similarity, 9) DESC, course_id)::int AS rank,
           course_id, similarity
    FROM (SELECT {ENROLMENT_KEY_SQL}, course_id, {cosine("profile", "embedding")} AS similarity
          FROM ({STUDENT_PROFILES}), store) {exclusion_clause}
    QUALIFY rank <= {top_k}"""


COURSE_CANDIDATES = _most_similar_sql(50)

UNSEEN_SUGGESTIONS = _most_similar_sql(
    10,
    f"ANTI JOIN student_info USING ({ENROLMENT_KEY_SQL}) ANTI JOIN student_vle USING ({ENROLMENT_KEY_SQL})",
)

_COLD_START_STUDENTS = f"""
SELECT id_student FROM student_info EXCEPT SELECT id_student FROM ({_COURSE_USAGE}) QUALIFY {_HAS_MIN_INTERACTIONS}
"""

POPULAR_LISTS = f"""
SELECT id_student,
       row_number() OVER (PARTITION BY id_student
                          ORDER BY num_students DESC, course_id)::int AS rank,
       course_id, num_students
FROM ({_COLD_START_STUDENTS}), ({CATALOGUE}) QUALIFY rank <= 10
"""

DEMOGRAPHIC_LISTS = f"""
WITH members AS (
    SELECT {ENROLMENT_KEY_SQL}, [coalesce(age_band, ''), coalesce(gender, '')] AS peers FROM student_info),
cold AS (
    SELECT id_student, first(peers ORDER BY code_presentation DESC, code_module DESC) AS peers
    FROM members JOIN ({_COLD_START_STUDENTS}) USING (id_student) GROUP BY id_student)
SELECT id_student,
       row_number() OVER (PARTITION BY id_student
                          ORDER BY coalesce(n, 0) DESC, num_students DESC, course_id)::int AS rank,
       course_id, coalesce(n, 0) AS group_enrolments
FROM (FROM cold, ({CATALOGUE}))
LEFT JOIN (SELECT {COURSE_KEY_SQL}, peers, count(*) AS n FROM members GROUP BY ALL) USING ({COURSE_KEY_SQL}, peers)
QUALIFY rank <= 10
"""

COURSE_DIFFICULTY = f"""
SELECT {COURSE_KEY_SQL}, dropout_rate, avg_score,
       0.6 * dropout_rate + 0.4 * (1 - avg_score / 100) AS difficulty
FROM ({COURSE_FEATURES})
"""

COURSE_ENGAGEMENT = f"""
WITH outcomes AS (
    SELECT {COURSE_KEY_SQL}, count(*) FILTER (probability >= 0.3) AS num_at_risk,
           avg(1 - label) FILTER (probability >= 0.3) AS kept,
           count(*) FILTER (final_result IN ('Pass', 'Distinction')) / count(*) AS completion
    FROM ({SCORED_ENROLMENTS}) JOIN student_info USING ({ENROLMENT_KEY_SQL}) GROUP BY ALL),
activity AS (
    SELECT {COURSE_KEY_SQL},
           coalesce((avg_clicks - min(avg_clicks) OVER ())
                    / nullif(max(avg_clicks) OVER () - min(avg_clicks) OVER (), 0), 0) AS clicks
    FROM ({COURSE_FEATURES}))
SELECT {COURSE_KEY_SQL}, num_at_risk, if(num_at_risk < 5, 0.5, kept) AS retention_score,
       if(num_at_risk < 5, 0.5, 0.5 * kept + 0.3 * clicks + 0.2 * completion) AS composite_score
FROM activity JOIN outcomes USING ({COURSE_KEY_SQL})
"""

ELIGIBLE_COURSES = f"""
SELECT {COURSE_ID} AS course_id, round(difficulty, 9) > 0.7 AS too_hard,
       module_presentation_length > 200 AS too_long, retention_score < 0.5 AS low_engagement,
       NOT (too_hard OR too_long OR low_engagement) AS eligible
FROM courses JOIN ({COURSE_DIFFICULTY}) USING ({COURSE_KEY_SQL}) JOIN ({COURSE_ENGAGEMENT}) USING ({COURSE_KEY_SQL})
"""

_COURSE_RATINGS = f"""
SELECT {COURSE_ID} AS course_id, retention_score, 1 - dropout_rate AS retained
FROM ({COURSE_ENGAGEMENT}) JOIN ({COURSE_FEATURES}) USING ({COURSE_KEY_SQL})
"""

RECOMMENDATIONS = f"""
WITH bands AS ({STUDENT_RISK_BANDS}),
blended AS (
    SELECT id_student, course_id, risk_band, eligible,
           bool_or(eligible) OVER (PARTITION BY id_student) AS has_eligible,
           CASE risk_band WHEN 'low' THEN 1.0 WHEN 'medium' THEN 0.6 ELSE 0.3 END AS alpha,
           alpha * similarity + (1 - alpha) * retention_score AS final_score
    FROM ({COURSE_CANDIDATES}) JOIN bands USING (id_student)
    JOIN ({_COURSE_RATINGS}) USING (course_id) JOIN ({ELIGIBLE_COURSES}) USING (course_id))
SELECT id_student,
       row_number() OVER (PARTITION BY id_student
                          ORDER BY round(final_score, 9) DESC, course_id)::int AS rank,
       course_id, risk_band,
       if(risk_band = 'high' AND NOT has_eligible, 'unfiltered', 'profile') AS source, final_score
FROM blended WHERE risk_band != 'high' OR eligible OR NOT has_eligible QUALIFY rank <= 10
UNION ALL
SELECT id_student, rank, course_id, risk_band, 'cold_start', NULL
FROM ({POPULAR_LISTS}) JOIN bands USING (id_student)
"""

RELEVANT_COURSES = f"""
SELECT id_student, {COURSE_ID} AS course_id, {SPLIT} AS split,
       coalesce(sum(sum_click), 0)::bigint AS total_clicks
FROM student_vle WHERE date BETWEEN 29 AND 56 GROUP BY ALL
"""

RANKING_METRICS = f"""
WITH relevant AS (
    SELECT id_student, list(course_id) AS wanted
    FROM ({RELEVANT_COURSES}) WHERE split = 'test' GROUP BY ALL),
students AS (
    SELECT id_student, risk_band AS band, len(wanted) AS n,
           count(*) FILTER (course_id IN wanted) AS hits,
           sum(if(course_id IN wanted, 1 / log2(rank + 1), 0)) AS gain
    FROM ({RECOMMENDATIONS}) JOIN relevant USING (id_student) GROUP BY ALL)
SELECT coalesce(band, 'all') AS risk_band, count(*) AS num_students,
       avg(hits / 10) AS precision_at_10, avg(hits / n) AS recall_at_10,
       avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(n, 10))])) AS ndcg_at_10
FROM students GROUP BY ROLLUP (band)
"""


def _list_means_sql(recommendations_sql: str, column_prefix: str) -> str:
    return f"""
    SELECT id_student, avg(retention_score) AS {column_prefix}engaged, avg(retained) AS {column_prefix}retained
    FROM ({recommendations_sql}) JOIN ({_COURSE_RATINGS}) USING (course_id) GROUP BY id_student"""


RECOMMENDATION_LIFT = f"""
SELECT coalesce(band, 'all') AS risk_band, count(*) AS num_students,
       avg(engaged) AS engagement, avg(plain_engaged) AS baseline_engagement,
       round(engagement / nullif(baseline_engagement, 0) - 1, 9) AS engagement_lift,
       avg(retained) AS retention, avg(plain_retained) AS baseline_retention,
       round(retention - baseline_retention, 9) AS retention_improvement
FROM (SELECT id_student, risk_band AS band FROM ({STUDENT_RISK_BANDS}))
JOIN ({_list_means_sql(RECOMMENDATIONS, "")}) USING (id_student)
JOIN ({_list_means_sql(_most_similar_sql(10), "plain_")}) USING (id_student)
GROUP BY ROLLUP (band)
"""
