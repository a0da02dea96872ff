"""DuckDB reference queries for the expected output of the ingestion and audit jobs."""

from staycourse.plans.enrolments_sql import CLICK_AGGREGATES
from staycourse.schemas import SOURCE_TABLES

_SOURCE_COLUMNS = [
    (table, field.name, field.dataType.simpleString(), field.nullable)
    for table, schema in SOURCE_TABLES.items()
    for field in schema
]

_VALIDATED_LINES_CTE = f"""
declared(table_name, name, type, nullable) AS (VALUES {", ".join(map(str, _SOURCE_COLUMNS))}),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) END AS raw
    FROM csv_lines),
fields AS (
    SELECT file_id, line_no, place,
           nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), '?') AS field
    FROM (SELECT file_id, line_no, unnest(raw) AS f, generate_subscripts(raw, 1) AS place
          FROM split)),
header_columns AS (
    SELECT h.file_id, len(h.raw) AS width, d.name, d.type, d.nullable,
           count(f.place) AS mentions, min(f.place) AS place
    FROM split h JOIN declared d USING (table_name)
    LEFT JOIN fields f ON f.file_id = h.file_id AND f.line_no = 1 AND f.field = d.name
    WHERE h.line_no = 1 GROUP BY ALL),
headers AS (
    SELECT file_id, width FROM header_columns GROUP BY ALL HAVING bool_and(mentions = 1)),
cells AS (
    SELECT file_id, line_no, name, field,
           CASE WHEN field IS NULL THEN nullable
                WHEN type = 'string' THEN true
                WHEN type = 'double' THEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
                ELSE regexp_full_match(field, '-?[0-9]+') AND
                     if(type = 'int', try_cast(field AS int), try_cast(field AS bigint)) IS NOT NULL
           END AS valid
    FROM fields JOIN header_columns USING (file_id, place)),
checked AS (
    SELECT file_id, line_no, table_name, delivered_at, line_text,
           CASE WHEN width IS NULL THEN 'header'
                WHEN len(raw) IS DISTINCT FROM width THEN 'shape'
                WHEN NOT valid THEN 'value' END AS reason
    FROM split LEFT JOIN headers USING (file_id)
    LEFT JOIN (SELECT file_id, line_no, bool_and(valid) AS valid FROM cells GROUP BY ALL)
        USING (file_id, line_no)
    WHERE line_no != 1 AND line_text != '')
"""


def _loaded_rows_sql(table: str) -> str:
    column_exprs = ", ".join(
        f"try_cast(max(field) FILTER (name = '{column}') AS {data_type}) AS {column}"
        for source_table, column, data_type, _ in _SOURCE_COLUMNS
        if source_table == table
    )
    return f"""
    WITH {_VALIDATED_LINES_CTE}
    SELECT file_id, line_no, delivered_at, {column_exprs}
    FROM checked JOIN cells USING (file_id, line_no)
    WHERE table_name = '{table}' AND reason IS NULL GROUP BY ALL"""


REJECTED_LINES = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_id, line_no, table_name, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

LOAD_SUMMARY = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT l.table_name, count(DISTINCT file_id) AS num_files,
       count(c.line_text) FILTER (reason IS NULL) AS rows_loaded, count(reason) AS rows_rejected,
       coalesce(sum(missing) FILTER (c.line_text IS NOT NULL AND reason IS NULL), 0)::bigint
           AS null_cells
FROM csv_lines l LEFT JOIN checked c USING (file_id, line_no)
LEFT JOIN (SELECT file_id, line_no, count(*) - count(field) AS missing FROM cells GROUP BY ALL)
    USING (file_id, line_no)
GROUP BY ALL
"""

DELIVERED_ENROLMENTS = (
    f"SELECT * EXCLUDE (delivered_at) FROM ({_loaded_rows_sql('student_info')})"
)

DELIVERED_CLICKS = (
    f"SELECT * EXCLUDE (delivered_at) FROM ({_loaded_rows_sql('student_vle')})"
)

MERGED_REGISTRATIONS = f"""
WITH latest AS (
    SELECT * FROM ({_loaded_rows_sql("student_registration")})
    QUALIFY row_number() OVER (PARTITION BY code_module, code_presentation, id_student
                               ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)
SELECT code_module, code_presentation, id_student,
       if(file_id IS NULL, r.date_registration, l.date_registration) AS date_registration,
       if(file_id IS NULL, r.date_unregistration, l.date_unregistration) AS date_unregistration,
       CASE WHEN r.id_student IS NULL THEN 'inserted'
            WHEN file_id IS NULL THEN 'unchanged'
            WHEN r.date_registration IS DISTINCT FROM l.date_registration
              OR r.date_unregistration IS DISTINCT FROM l.date_unregistration THEN 'updated'
            ELSE 'unchanged' END AS status
FROM student_registration r FULL JOIN latest l USING (code_module, code_presentation, id_student)
"""

REFRESHED_CLICK_FEATURES = f"""
SELECT code_module, code_presentation, id_student, {CLICK_AGGREGATES}, count(file_id) AS new_rows
FROM (SELECT * FROM student_vle UNION ALL BY NAME SELECT * FROM ({DELIVERED_CLICKS})),
     (SELECT 28 AS cutoff_day)
WHERE date <= cutoff_day GROUP BY ALL
"""

TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS num_rows,
               (SELECT count(*)::int FROM (DESCRIBE {table})) AS num_columns FROM {table}"""
    for table in SOURCE_TABLES
)

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count({column}) AS num_null,
           count(*) FILTER ({f"isnan({column})" if data_type == "double" else "false"}) AS num_nan,
           count(*) FILTER ({f"isinf({column})" if data_type == "double" else "false"}) AS num_infinite,
           count(*) FILTER ({column}::text = '') AS num_empty
    FROM {table}""" for table, column, data_type, _ in _SOURCE_COLUMNS)


def _orphan_check_sql(
    check_name: str, table: str, reference_table: str, join_key: str
) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,
           count(*) AS rows_failed
    FROM {table} ANTI JOIN {reference_table} USING ({join_key})"""


_COURSE_KEY_SQL = "code_module, code_presentation"
_ENROLMENT_KEY_SQL = f"{_COURSE_KEY_SQL}, id_student"

KEY_INTEGRITY = f"""
{_orphan_check_sql("course_without_enrolment", "courses", "student_info", _COURSE_KEY_SQL)}
UNION ALL {_orphan_check_sql("enrolment_without_course", "student_info", "courses", _COURSE_KEY_SQL)}
UNION ALL
{_orphan_check_sql("enrolment_without_registration", "student_info", "student_registration", _ENROLMENT_KEY_SQL)}
UNION ALL
{_orphan_check_sql("registration_without_enrolment", "student_registration", "student_info", _ENROLMENT_KEY_SQL)}
UNION ALL {_orphan_check_sql("click_without_enrolment", "student_vle", "student_info", _ENROLMENT_KEY_SQL)}
UNION ALL {_orphan_check_sql("click_without_site", "student_vle", "vle", "id_site")}
UNION ALL
{_orphan_check_sql("submission_without_assessment", "student_assessment", "assessments", "id_assessment")}
UNION ALL
SELECT 'submission_without_enrolment', (SELECT count(*) FROM student_assessment), count(*)
FROM student_assessment JOIN assessments USING (id_assessment)
ANTI JOIN student_info USING ({_ENROLMENT_KEY_SQL})
UNION ALL
SELECT 'repeated_click', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_vle))
FROM student_vle
UNION ALL
SELECT 'repeated_submission', count(*), count(*) - count(DISTINCT (id_assessment, id_student))
FROM student_assessment
"""
