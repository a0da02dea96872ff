"""Strict parsing and validation of a single CSV line.

Spark's built-in CSV reader tolerates stray quotes and trims numbers. Deliveries with those errors
must be rejected instead, so the grammar is defined here as regular expressions.
"""

from __future__ import annotations

from staycourse.functions.numbers import is_finite

# The two representations of a missing value in delivered files.
NULL_MARKERS = "('', '?')"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
# Fast path for the common case where no quoted field contains a comma or an escaped quote.
_SIMPLE_LINE_PATTERN = r'\A(?:"[^",]*+",|[^",]*+,)++\z'

# Accepted number format for each SQL type.
NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}


def marker_to_null(field: str) -> str:
    """Replace a null marker with null, leaving other values unchanged."""
    return f"if({field} IN {NULL_MARKERS}, NULL, {field})"


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields; null if the line is malformed."""
    terminated_line = f"concat({line}, ',')"
    unquote = """f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {terminated_line} RLIKE r'{_SIMPLE_LINE_PATTERN}' THEN split(replace({line}, '"', ''), ',')
             WHEN {terminated_line} RLIKE r'{_LINE_PATTERN}'
             THEN transform(regexp_extract_all({terminated_line}, r'({_FIELD_PATTERN}),'), {unquote})
        END"""


def is_number_or_null(field: str, type_name: str) -> str:
    """Check whether an unquoted field is a null marker or a valid number for the SQL type."""
    matches_format = rf"{field} RLIKE r'\A{NUMBER_PATTERNS[type_name]}\z'"
    in_range = is_finite(f"double(try_cast({field} AS {type_name}))")
    return f"({field} IN {NULL_MARKERS} OR {matches_format} AND {in_range} IS TRUE)"
