"""Data quality checks for source data that the feature jobs would silently impute, drop or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staycourse.functions.sql import text
from staycourse.operators.frames import union_all
from staycourse.operators.profiling import count_rows_by_key, count_missing_values
from staycourse.schemas import COURSE_KEY, ENROLMENT_KEY, SOURCE_TABLES, Tables


def table_sizes(tables: Tables) -> DataFrame:
    """Return the row and column counts of each source table."""
    return union_all(
        tables[name].selectExpr(
            f"{text(name)} AS table_name",
            "count(*) AS num_rows",
            f"{len(tables[name].columns)} AS num_columns",
        )
        for name in SOURCE_TABLES
    )


def audit_missing_values(tables: Tables) -> DataFrame:
    """Count the null, NaN, infinite and empty values in every column of the source tables."""
    return union_all(
        count_missing_values(tables[name]).selectExpr(
            f"{text(name)} AS table_name", "*"
        )
        for name in SOURCE_TABLES
    )


def audit_key_integrity(tables: Tables) -> DataFrame:
    """Count orphaned rows (whose key is missing from a related table) and duplicate rows.

    The click log is aggregated to counts per key and never joined at row level.
    """
    enrolments = tables["student_info"]
    clicks = tables["student_vle"]
    assessments = tables["assessments"]
    submissions = tables["student_assessment"]
    submissions_with_course = submissions.select("id_assessment", "id_student").join(
        assessments.select("id_assessment", *COURSE_KEY), "id_assessment", "left"
    )
    enrolment_keyed_tables = {
        "enrolments": enrolments,
        "registrations": tables["student_registration"],
        "clicks": clicks,
        "submissions": submissions_with_course,
    }
    return union_all(
        [
            _summarise_checks(
                count_rows_by_key(
                    COURSE_KEY, {"courses": tables["courses"], "enrolments": enrolments}
                ),
                course_without_enrolment=_orphan_check_exprs("courses", "enrolments"),
                enrolment_without_course=_orphan_check_exprs("enrolments", "courses"),
            ),
            _summarise_checks(
                count_rows_by_key(ENROLMENT_KEY, enrolment_keyed_tables),
                enrolment_without_registration=_orphan_check_exprs(
                    "enrolments", "registrations"
                ),
                registration_without_enrolment=_orphan_check_exprs(
                    "registrations", "enrolments"
                ),
                click_without_enrolment=_orphan_check_exprs("clicks", "enrolments"),
                submission_without_enrolment=_orphan_check_exprs(
                    "submissions", "enrolments", among="code_module IS NOT NULL"
                ),
            ),
            _summarise_checks(
                count_rows_by_key(
                    ["id_site"], {"clicks": clicks, "sites": tables["vle"]}
                ),
                click_without_site=_orphan_check_exprs("clicks", "sites"),
            ),
            _summarise_checks(
                count_rows_by_key(
                    ["id_assessment"],
                    {"submissions": submissions, "known": assessments},
                ),
                submission_without_assessment=_orphan_check_exprs(
                    "submissions", "known"
                ),
            ),
            _summarise_checks(
                count_rows_by_key(
                    SOURCE_TABLES["student_vle"].names, {"clicks": clicks}
                ),
                repeated_click=_duplicate_check_exprs("clicks"),
            ),
            _summarise_checks(
                count_rows_by_key(
                    ["id_assessment", "id_student"], {"submissions": submissions}
                ),
                repeated_submission=_duplicate_check_exprs("submissions"),
            ),
        ]
    )


def _orphan_check_exprs(
    count_column: str, ref_count_column: str, among: str = "true"
) -> tuple[str, str]:
    return count_column, f"if({among} AND {ref_count_column} = 0, {count_column}, 0)"


def _duplicate_check_exprs(count_column: str) -> tuple[str, str]:
    return count_column, f"{count_column} - 1"


def _summarise_checks(key_counts: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check, with its checked and failed row counts summed over all keys."""
    check_structs = ", ".join(
        f"struct({text(name)} AS check_name, coalesce(sum({checked_expr}), 0) AS rows_checked,"
        f" coalesce(sum({failed_expr}), 0) AS rows_failed)"
        for name, (checked_expr, failed_expr) in checks.items()
    )
    return key_counts.selectExpr(f"array({check_structs}) AS checks").selectExpr(
        "inline(checks)"
    )
