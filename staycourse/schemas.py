"""Keys and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = [*COURSE_KEY, "id_student"]

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()
_FLOATS = ArrayType(FloatType())
_COURSE_KEY_FIELDS = {"code_module": _TEXT, "code_presentation": _TEXT}
_ENROLMENT_KEY_FIELDS = {**_COURSE_KEY_FIELDS, "id_student": _LONG}


def _table(required: Mapping[str, DataType], **nullable: DataType) -> StructType:
    columns = {**required, **nullable}
    return StructType(
        [StructField(name, columns[name], name in nullable) for name in columns]
    )


SOURCE_TABLES = {
    "courses": _table({**_COURSE_KEY_FIELDS, "module_presentation_length": _INT}),
    "student_info": _table(
        _ENROLMENT_KEY_FIELDS,
        gender=_TEXT,
        region=_TEXT,
        highest_education=_TEXT,
        imd_band=_TEXT,
        age_band=_TEXT,
        num_of_prev_attempts=_INT,
        studied_credits=_INT,
        disability=_TEXT,
        final_result=_TEXT,
    ),
    "student_registration": _table(
        _ENROLMENT_KEY_FIELDS, date_registration=_INT, date_unregistration=_INT
    ),
    "student_vle": _table(
        {**_ENROLMENT_KEY_FIELDS, "id_site": _LONG}, date=_INT, sum_click=_INT
    ),
    "vle": _table(
        {"id_site": _LONG, **_COURSE_KEY_FIELDS},
        activity_type=_TEXT,
        week_from=_INT,
        week_to=_INT,
    ),
    "assessments": _table(
        {"id_assessment": _LONG, **_COURSE_KEY_FIELDS},
        assessment_type=_TEXT,
        date=_INT,
        weight=_DOUBLE,
    ),
    "student_assessment": _table(
        {"id_assessment": _LONG, "id_student": _LONG},
        date_submitted=_INT,
        is_banked=_INT,
        score=_DOUBLE,
    ),
}

INPUT_TABLES = {
    **SOURCE_TABLES,
    "csv_lines": _table(
        {
            "file_id": _LONG,
            "line_no": _INT,
            "table_name": _TEXT,
            "delivered_at": _TIME,
            "line_text": _TEXT,
        }
    ),
    "search_requests": _table(
        {"request_id": _LONG, "requested_at": _TIME},
        course_id=_TEXT,
        query_vector=_FLOATS,
        k=_INT,
    ),
    "token_vectors": _table({"token": _TEXT, "vector": _FLOATS}),
    "saved_model": _table(
        {"feature": _TEXT, "center": _DOUBLE, "spread": _DOUBLE, "weight": _DOUBLE}
    ),
    "embeddings": _table({"vec_id": _LONG}, embedding=_FLOATS),
}
