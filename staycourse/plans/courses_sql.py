"""DuckDB reference queries for the course jobs."""

from staycourse.plans.enrolments_sql import ENROLMENT_KEY_SQL, LABEL

COURSE_KEY_SQL = "code_module, code_presentation"
COURSE_ID = "code_module || '-' || code_presentation"

COURSE_FEATURES = f"""
WITH enrolled AS (
    SELECT {COURSE_KEY_SQL}, count(*) AS num_students, avg({LABEL}) AS dropout_rate,
           avg(coalesce(gender = 'F', false)::int) AS pct_female,
           avg(CASE age_band WHEN '0-35' THEN 25 WHEN '35-55' THEN 45 WHEN '55<=' THEN 60
                             ELSE 35 END) AS avg_age,
           avg(date_unregistration) FILTER (final_result = 'Withdrawn') AS dropout_day
    FROM student_info LEFT JOIN student_registration USING ({ENROLMENT_KEY_SQL}) GROUP BY ALL),
clicked AS (
    SELECT {COURSE_KEY_SQL}, sum(sum_click) / count(DISTINCT id_student) AS clicks,
           count(DISTINCT id_site) AS sites
    FROM student_vle GROUP BY ALL),
assessed AS (
    SELECT {COURSE_KEY_SQL}, count(DISTINCT id_assessment) AS tasks,
           avg(score) FILTER (isfinite(score)) AS mark
    FROM assessments LEFT JOIN student_assessment USING (id_assessment) GROUP BY ALL)
SELECT {COURSE_KEY_SQL}, module_presentation_length::bigint AS duration_days, num_students, dropout_rate,
       pct_female, avg_age, coalesce(clicks, 0) AS avg_clicks, coalesce(sites, 0) AS num_resources,
       coalesce(tasks, 0) AS num_assessments, coalesce(mark, 0) AS avg_score,
       coalesce(dropout_day, 0) AS avg_dropout_day
FROM courses JOIN enrolled USING ({COURSE_KEY_SQL})
LEFT JOIN clicked USING ({COURSE_KEY_SQL}) LEFT JOIN assessed USING ({COURSE_KEY_SQL})
"""

COURSE_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY {COURSE_KEY_SQL})::int AS row_no, {COURSE_KEY_SQL}, num_students, dropout_rate,
       avg_dropout_day
FROM ({COURSE_FEATURES}) QUALIFY row_no <= 5
"""

_STATISTIC_COLUMNS = [
    "num_students",
    "dropout_rate",
    "avg_score",
    "avg_clicks",
    "duration_days",
    "num_assessments",
    "num_resources",
    "pct_female",
    "avg_age",
    "avg_dropout_day",
]

UNPIVOTED_COURSE_STATISTICS = f"""
SELECT {COURSE_KEY_SQL}, unnest({_STATISTIC_COLUMNS}) AS feature, unnest(range(10))::int AS slot,
       unnest([{", ".join(_STATISTIC_COLUMNS)}]::double[]) AS raw_value
FROM ({COURSE_FEATURES})
"""

COURSE_FEATURE_PROFILE = f"""
SELECT feature, count(raw_value) AS num_values, avg(raw_value) AS mean_value,
       stddev_samp(raw_value) AS std_value, min(raw_value) AS min_value,
       quantile_cont(raw_value, 0.25) AS p25, quantile_cont(raw_value, 0.5) AS p50,
       quantile_cont(raw_value, 0.75) AS p75, max(raw_value) AS max_value
FROM (SELECT unnest({_STATISTIC_COLUMNS}) AS feature) LEFT JOIN ({UNPIVOTED_COURSE_STATISTICS}) USING (feature)
GROUP BY feature
"""

COURSE_STANDARD_SCORES = f"""
SELECT *, if(min(raw_value) OVER w = max(raw_value) OVER w, 0,
             (raw_value - avg(raw_value) OVER w) / stddev_pop(raw_value) OVER w) AS standard_value
FROM ({UNPIVOTED_COURSE_STATISTICS}) WINDOW w AS (PARTITION BY feature)
"""

WITHDRAWAL_TIMELINE = f"""
WITH weekly AS (
    SELECT {COURSE_KEY_SQL}, floor(date_unregistration / 7)::int AS week_no, count(*) AS withdrawals
    FROM student_info JOIN student_registration USING ({ENROLMENT_KEY_SQL})
    WHERE final_result = 'Withdrawn' AND date_unregistration IS NOT NULL GROUP BY ALL)
SELECT weekly.*,
       sum(withdrawals) OVER (PARTITION BY {COURSE_KEY_SQL} ORDER BY week_no)::bigint
           AS cumulative_withdrawals,
       1 - cumulative_withdrawals / n AS share_remaining
FROM weekly JOIN (SELECT {COURSE_KEY_SQL}, count(*) AS n FROM student_info GROUP BY ALL) USING ({COURSE_KEY_SQL})
"""

ASSESSMENT_TIMELINESS = f"""
SELECT id_assessment, {COURSE_KEY_SQL}, date AS due_day, count(id_student) AS num_submissions,
       count(DISTINCT id_student) AS num_students,
       count(*) FILTER (date_submitted > date) AS num_late,
       avg(date::bigint - date_submitted) AS avg_days_early,
       avg(score) FILTER (isfinite(score)) AS avg_score
FROM assessments LEFT JOIN student_assessment USING (id_assessment) GROUP BY ALL
"""
