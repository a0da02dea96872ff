"""DuckDB reference queries for the enrolment feature jobs."""

ENROLMENT_KEY_SQL = "code_module, code_presentation, id_student"
LABEL = "coalesce(final_result = 'Withdrawn', false)::int"
IS_TRAIN = "code_presentation IN ('2013B', '2013J', '2014B')"
SPLIT = f"""CASE WHEN {IS_TRAIN} THEN 'train'
                 WHEN code_presentation = '2014J' THEN 'test' ELSE 'unused' END"""
FEATURE_NAMES = """[
    'gender', 'region', 'highest_education', 'imd_band', 'age_band', 'num_of_prev_attempts',
    'studied_credits', 'disability', 'total_clicks', 'avg_clicks_per_day', 'std_clicks',
    'first_access', 'last_access', 'days_active', 'days_since_last_access', 'engagement_span',
    'engagement_intensity', 'avg_score', 'std_score', 'min_score', 'max_score',
    'num_assessments_submitted', 'num_late_submissions', 'date_registration']"""

CLICK_AGGREGATES = """
    coalesce(sum(sum_click), 0)::bigint AS total_clicks,
    coalesce(avg(sum_click), 0) AS avg_clicks_per_day,
    coalesce(stddev_samp(sum_click), 0) AS std_clicks,
    coalesce(min(date), 0)::bigint AS first_access,
    coalesce(max(date), 0)::bigint AS last_access,
    count(DISTINCT date) AS days_active,
    coalesce(min(cutoff_day - date::bigint), 0) AS days_since_last_access,
    coalesce(max(date)::bigint - min(date), 0) AS engagement_span,
    coalesce(sum(sum_click) / count(DISTINCT date), 0) AS engagement_intensity
"""

CLICK_FEATURES = f"""
SELECT {ENROLMENT_KEY_SQL}, {CLICK_AGGREGATES}
FROM student_vle, (SELECT 28 AS cutoff_day) WHERE date <= cutoff_day GROUP BY ALL
"""

WEEKLY_CLICK_SNAPSHOTS = f"""
WITH weeks AS (SELECT unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS cutoff_day)
SELECT {ENROLMENT_KEY_SQL}, cutoff_day, {CLICK_AGGREGATES}
FROM (FROM student_info, weeks)
LEFT JOIN (FROM student_vle, weeks WHERE date <= cutoff_day) USING ({ENROLMENT_KEY_SQL}, cutoff_day)
GROUP BY ALL
"""

_SCORE_AGGREGATES = """
    if(isfinite(avg(mark)), avg(mark), 0) AS avg_score,
    if(bool_or(isinf(mark)), 0, coalesce(stddev_samp(mark) FILTER (isfinite(mark)), 0))
        AS std_score,
    if(isfinite(min(mark)), min(mark), 0) AS min_score,
    if(isfinite(max(mark)), max(mark), 0) AS max_score,
    count(mark) AS num_assessments_submitted,
    coalesce(max(date_submitted), 0)::bigint AS last_submission_day,
    count(*) FILTER (date_submitted > date) AS num_late_submissions
"""

_EARLY_SUBMISSIONS = """
SELECT *, if(isnan(score), NULL, score) AS mark
FROM student_assessment JOIN assessments USING (id_assessment) WHERE date <= 28
"""

ASSESSMENT_FEATURES = f"SELECT {ENROLMENT_KEY_SQL}, {_SCORE_AGGREGATES} FROM ({_EARLY_SUBMISSIONS}) GROUP BY ALL"


def _behaviour_features_sql(submissions_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (cutoff_day) FROM ({WEEKLY_CLICK_SNAPSHOTS})
    JOIN (SELECT {ENROLMENT_KEY_SQL}, {_SCORE_AGGREGATES}
          FROM student_info LEFT JOIN ({submissions_sql}) USING ({ENROLMENT_KEY_SQL}) GROUP BY ALL) USING ({ENROLMENT_KEY_SQL})
    WHERE cutoff_day = 28"""


ENROLMENT_FEATURES = f"""
SELECT {ENROLMENT_KEY_SQL}, coalesce(gender, '') AS gender, coalesce(region, '') AS region,
       coalesce(highest_education, '') AS highest_education, coalesce(imd_band, '') AS imd_band,
       coalesce(age_band, '') AS age_band,
       coalesce(num_of_prev_attempts, 0) AS num_of_prev_attempts,
       coalesce(studied_credits, 0) AS studied_credits, coalesce(disability, '') AS disability,
       coalesce(final_result, '') AS final_result, behaviour.* EXCLUDE ({ENROLMENT_KEY_SQL}),
       coalesce(date_registration, 0)::bigint AS date_registration,
       coalesce(date_unregistration, 0)::bigint AS date_unregistration
FROM student_info JOIN ({_behaviour_features_sql(_EARLY_SUBMISSIONS)}) behaviour USING ({ENROLMENT_KEY_SQL})
LEFT JOIN student_registration USING ({ENROLMENT_KEY_SQL})
"""

STILL_REGISTERED_JOIN = f"""
ANTI JOIN (FROM student_registration WHERE date_unregistration <= 28) USING ({ENROLMENT_KEY_SQL})
"""

LEAK_FREE_FEATURES = f"""
SELECT {ENROLMENT_KEY_SQL}, {LABEL} AS label, behaviour.* EXCLUDE ({ENROLMENT_KEY_SQL})
FROM student_info
JOIN ({_behaviour_features_sql(f"{_EARLY_SUBMISSIONS} AND date_submitted <= 28")}) behaviour USING ({ENROLMENT_KEY_SQL})
{STILL_REGISTERED_JOIN}
"""

_ACTIVITY_TYPES = (
    "homepage",
    "reading",
    "forum",
    "quiz",
    "video",
    "link",
    "wiki",
    "glossary",
)
_CLICKS_BY_ACTIVITY_TYPE = ", ".join(
    f"coalesce(sum(sum_click) FILTER (kind = '{activity_type}'), 0)::bigint AS clicks_{activity_type}"
    for activity_type in (*_ACTIVITY_TYPES, "other")
)

ACTIVITY_TYPE_FEATURES = f"""
SELECT {ENROLMENT_KEY_SQL}, {_CLICKS_BY_ACTIVITY_TYPE}
FROM student_info LEFT JOIN (
    SELECT student_vle.*, if(activity_type IN {_ACTIVITY_TYPES}, activity_type, 'other') AS kind
    FROM student_vle LEFT JOIN vle USING (id_site) WHERE date <= 28) USING ({ENROLMENT_KEY_SQL})
GROUP BY ALL
"""

CATEGORY_CODES = """
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::int AS code,
       count(*) AS num_rows
FROM (SELECT column_name, coalesce(cell, '') AS category
      FROM student_info UNPIVOT INCLUDE NULLS (
          cell FOR column_name
          IN (gender, region, highest_education, imd_band, age_band, disability)))
GROUP BY column_name, category
"""

MODEL_INPUTS = f"""
SELECT {ENROLMENT_KEY_SQL}, {LABEL} AS label,
       [dense_rank() OVER (ORDER BY gender) - 1, dense_rank() OVER (ORDER BY region) - 1,
        dense_rank() OVER (ORDER BY highest_education) - 1,
        dense_rank() OVER (ORDER BY imd_band) - 1, dense_rank() OVER (ORDER BY age_band) - 1,
        num_of_prev_attempts, studied_credits, dense_rank() OVER (ORDER BY disability) - 1,
        total_clicks, avg_clicks_per_day, std_clicks, first_access, last_access, days_active,
        days_since_last_access, engagement_span, engagement_intensity, avg_score, std_score,
        min_score, max_score, num_assessments_submitted, num_late_submissions,
        date_registration]::double[] AS features
FROM ({ENROLMENT_FEATURES})
"""

UNPIVOTED_INPUTS = f"""
SELECT {ENROLMENT_KEY_SQL}, label, unnest({FEATURE_NAMES}) AS feature, unnest(features) AS x,
       generate_subscripts(features, 1) AS place
FROM ({MODEL_INPUTS})
"""


def _scaled_inputs_sql(center_expr: str, scale_expr: str) -> str:
    return f"""
    WITH cells AS ({UNPIVOTED_INPUTS}),
    scaling AS (
        SELECT place, {center_expr} AS center, if(min(x) = max(x), 1, {scale_expr}) AS spread
        FROM cells WHERE {IS_TRAIN} GROUP BY place)
    SELECT {ENROLMENT_KEY_SQL}, label, {IS_TRAIN} AS is_train,
           list((x - center) / spread ORDER BY place) AS scaled
    FROM cells JOIN scaling USING (place) GROUP BY ALL"""


STANDARD_SCALED_INPUTS = _scaled_inputs_sql("avg(x)", "stddev_pop(x)")

MINMAX_SCALED_INPUTS = _scaled_inputs_sql("min(x)", "max(x) - min(x)")

MINORITY_NEIGHBOURS = f"""
WITH training AS (FROM ({STANDARD_SCALED_INPUTS}) WHERE is_train),
minority AS (FROM training WHERE label = (SELECT (2 * sum(label) <= count(*))::int FROM training))
SELECT a.code_module, a.code_presentation, a.id_student,
       row_number() OVER (PARTITION BY a.code_module, a.code_presentation, a.id_student
                          ORDER BY round(list_distance(a.scaled, b.scaled) ** 2, 9),
                                   b.code_module, b.code_presentation, b.id_student)::int AS rank,
       b.code_module AS neighbour_module, b.code_presentation AS neighbour_presentation,
       b.id_student AS neighbour_student, list_distance(a.scaled, b.scaled) AS distance
FROM minority a JOIN minority b
  ON (a.code_module, a.code_presentation, a.id_student)
  != (b.code_module, b.code_presentation, b.id_student)
QUALIFY rank <= 5
"""

RANDOM_SPLIT_SUMMARY = f"""
WITH whole AS (SELECT count(*) AS n, coalesce(sum({LABEL}), 0) AS n1 FROM student_info),
sizes AS (
    SELECT *, (n + 4) // 5 AS t, coalesce((2 * t * n1 + n - 1) // nullif(2 * n, 0), 0) AS t1
    FROM whole)
SELECT split, size::bigint AS num_enrolments, dropped / nullif(size, 0) AS dropout_rate
FROM sizes, (VALUES ('train', n - t, n1 - t1), ('test', t, t1), ('all', n, n1))
    AS sides(split, size, dropped)
"""

TEMPORAL_SPLIT_SUMMARY = f"""
SELECT name AS split, count(id_student) AS num_enrolments,
       count(DISTINCT id_student) AS num_students,
       count(DISTINCT code_module || '-' || code_presentation) AS num_courses,
       avg(label) AS dropout_rate,
       count(DISTINCT id_student) FILTER (in_train) AS students_in_train
FROM (SELECT unnest(['train', 'test', 'unused', 'all']) AS name)
LEFT JOIN (SELECT *, {LABEL} AS label, {SPLIT} AS side,
                  id_student IN (SELECT id_student FROM student_info WHERE {IS_TRAIN}) AS in_train
           FROM student_info) ON name IN (side, 'all')
GROUP BY name
"""
