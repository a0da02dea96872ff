"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from staycourse.plans.enrolments_sql import ENROLMENT_FEATURES, ENROLMENT_KEY_SQL
from staycourse.plans.scoring_sql import SCORED_ENROLMENTS

WEEKLY_COURSE_ACTIVITY = """
SELECT code_module, code_presentation, floor(date / 7)::int AS week_no,
       coalesce(sum(sum_click), 0)::bigint AS total_clicks,
       count(DISTINCT id_student) AS active_students, count(DISTINCT id_site) AS num_resources,
       total_clicks / active_students AS avg_clicks
FROM student_vle WHERE date IS NOT NULL GROUP BY code_module, code_presentation, week_no
"""

ACTIVITY_SPELLS = f"""
WITH daily AS (
    SELECT {ENROLMENT_KEY_SQL}, date, coalesce(sum(sum_click), 0) AS clicks,
           date::bigint - lag(date) OVER (PARTITION BY {ENROLMENT_KEY_SQL} ORDER BY date) > 7 AS after_gap
    FROM student_vle WHERE date IS NOT NULL GROUP BY {ENROLMENT_KEY_SQL}, date)
SELECT {ENROLMENT_KEY_SQL}, min(date) AS first_day, max(date) AS last_day, count(*) AS days_active,
       sum(clicks)::bigint AS total_clicks
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY {ENROLMENT_KEY_SQL} ORDER BY date) AS spell
      FROM daily)
GROUP BY {ENROLMENT_KEY_SQL}, spell
"""

CURRENT_RISK = f"""
SELECT {ENROLMENT_KEY_SQL}, total_clicks, probability, prediction,
       CASE WHEN probability < 0.3 THEN 'low'
            WHEN probability >= 0.6 THEN 'high' ELSE 'medium' END AS risk_band
FROM ({SCORED_ENROLMENTS}) JOIN ({ENROLMENT_FEATURES}) USING ({ENROLMENT_KEY_SQL})
"""
