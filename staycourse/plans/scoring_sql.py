"""DuckDB reference queries for the scoring jobs."""

from staycourse.plans.enrolments_sql import (
    ENROLMENT_FEATURES,
    UNPIVOTED_INPUTS,
    ENROLMENT_KEY_SQL,
    STILL_REGISTERED_JOIN,
)

_LOG_ODDS_TERMS = f"""
SELECT cells.*, coalesce(weight * (x - center) / if(spread = 0, 1, spread), 0) AS term
FROM ({UNPIVOTED_INPUTS}) cells LEFT JOIN saved_model USING (feature)
"""

SCORED_ENROLMENTS = f"""
WITH log_odds AS (
    SELECT {ENROLMENT_KEY_SQL}, label,
           sum(term) + (SELECT coalesce(sum(weight), 0) FROM saved_model
                        WHERE feature = 'intercept') AS z
    FROM ({_LOG_ODDS_TERMS}) GROUP BY {ENROLMENT_KEY_SQL}, label)
SELECT {ENROLMENT_KEY_SQL}, label, 1 / (1 + exp(least(-z, 700))) AS probability,
       (probability >= 0.4)::int AS prediction, (probability > 0.5)::int AS default_prediction
FROM log_odds
"""

STUDENT_RISK_BANDS = f"""
SELECT id_student, count(*) AS num_enrolments, max(probability) AS probability,
       CASE WHEN max(probability) < 0.3 THEN 'low'
            WHEN max(probability) >= 0.6 THEN 'high' ELSE 'medium' END AS risk_band
FROM ({SCORED_ENROLMENTS}) GROUP BY id_student
"""

OUTREACH_LIST = f"""
SELECT {ENROLMENT_KEY_SQL}, row_number() OVER (PARTITION BY code_module, code_presentation
                                 ORDER BY round(probability, 9) DESC, id_student) AS rank,
       probability, total_clicks, days_active, num_late_submissions
FROM ({SCORED_ENROLMENTS}) JOIN ({ENROLMENT_FEATURES}) USING ({ENROLMENT_KEY_SQL}) {STILL_REGISTERED_JOIN}
WHERE probability >= 0.4
"""

RISK_REASONS = f"""
SELECT {ENROLMENT_KEY_SQL}, probability,
       row_number() OVER (PARTITION BY {ENROLMENT_KEY_SQL} ORDER BY round(term, 9) DESC, feature)::int AS rank,
       feature, x AS value, term AS contribution
FROM (SELECT {ENROLMENT_KEY_SQL}, probability FROM ({OUTREACH_LIST})) JOIN ({_LOG_ODDS_TERMS}) USING ({ENROLMENT_KEY_SQL})
WHERE round(term, 9) > 0 QUALIFY rank <= 3
"""

CONFUSION_MATRIX = f"""
SELECT label, prediction, count(id_student) AS num_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
LEFT JOIN ({SCORED_ENROLMENTS}) USING (label, prediction) GROUP BY ALL
"""

_CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 1 AND flagged) AS tp
"""
_RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""

METRICS_BY_GROUP = f"""
SELECT dimension, coalesce(cell, '') AS group_value, {_CONFUSION_COUNTS},
       (tp + tn) / count(*) AS accuracy, {_RATES}
FROM (SELECT label, prediction = 1 AS flagged, code_presentation, gender, age_band, imd_band,
             disability
      FROM ({SCORED_ENROLMENTS}) JOIN student_info USING ({ENROLMENT_KEY_SQL}))
UNPIVOT INCLUDE NULLS (
    cell FOR dimension IN (code_presentation, gender, age_band, imd_band, disability))
GROUP BY dimension, group_value
"""

THRESHOLD_SWEEP = f"""
SELECT threshold_pct, {_CONFUSION_COUNTS}, {_RATES}
FROM (SELECT pct::int AS threshold_pct, label, probability >= pct / 100 AS flagged
      FROM range(101) AS thresholds(pct) LEFT JOIN ({SCORED_ENROLMENTS}) ON true)
GROUP BY threshold_pct
"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT row_name, count(*) FILTER (label = class AND prediction = class) AS correct,
           count(*) FILTER (label = class) AS support,
           coalesce(correct / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES ('Stayed', 0), ('Dropped', 1)) AS names(row_name, class)
    LEFT JOIN ({SCORED_ENROLMENTS}) ON true GROUP BY row_name)
SELECT row_name, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support)::bigint
FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * support) / greatest(sum(support), 1),
       sum(r * support) / greatest(sum(support), 1), sum(f * support) / greatest(sum(support), 1),
       sum(support)::bigint
FROM classes
"""

RISK_CALIBRATION = f"""
SELECT code_presentation, least(floor(10 * probability), 9)::int AS risk_bin,
       count(*) AS num_enrolments, avg(probability) AS mean_probability,
       avg(label) AS dropout_rate, avg((probability - label) ** 2) AS brier_score
FROM ({SCORED_ENROLMENTS}) GROUP BY ALL
"""

ROC_AUC_BY_COURSE = f"""
WITH scored AS (SELECT *, round(probability, 9) AS p FROM ({SCORED_ENROLMENTS})),
pairs AS (
    SELECT code_module, code_presentation, avg((sign(leaver.p - stayer.p) + 1) / 2) AS roc_auc
    FROM scored leaver JOIN scored stayer USING (code_module, code_presentation)
    WHERE leaver.label = 1 AND stayer.label = 0 GROUP BY ALL)
SELECT code_module, code_presentation, count(*) FILTER (label = 1) AS num_dropped,
       count(*) FILTER (label = 0) AS num_stayed, roc_auc
FROM scored LEFT JOIN pairs USING (code_module, code_presentation) GROUP BY ALL
"""
