"""SQL expressions for strict RFC 4180 CSV parsing.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently, so it cannot
distinguish malformed records from valid ones. These expressions never repair their input.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",\r\n]*+'

# First line of a multiline record: any complete fields, then the start of a quoted field with a line break.
RECORD_HEAD = f'(?:(?:{_FIELD}),)*+"{_QUOTED_TEXT}'

# Last line of a multiline record: the end of the quoted field, then any remaining fields.
RECORD_TAIL = f'{_QUOTED_TEXT}"(?:,(?:{_FIELD}))*+'


def record_pattern(num_fields: int) -> str:
    """Return a regex, valid in both Java and Python, that matches a record with exactly ``num_fields`` fields."""
    return f"(?:{_FIELD})(?:,(?:{_FIELD})){{{num_fields - 1}}}"


def evaluate_once(expression: str, alias: str) -> str:
    """Wrap an expression in a generator so downstream filters reuse its result instead of recomputing it."""
    return f"explode(array({expression})) AS {alias}"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether the entire text matches the regex."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def raw_fields(text: str, num_fields: int) -> str:
    """Return SQL that splits text into fields, keeping quotes; null unless it is one ``num_fields``-field record."""
    is_well_formed = matches(text, record_pattern(num_fields))
    quoted_fields = f"regexp_extract_all({text} || ',', r'({_FIELD}),')"
    return f"""IF({is_well_formed}, IF(contains({text}, '"'), {quoted_fields}, split({text}, ',')), NULL)"""


def unquote_field(field: str) -> str:
    """Return SQL that unquotes and unescapes a raw field, yielding null if it is empty."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""


def starts_with_field(text: str, value: str) -> str:
    """Return a SQL predicate that checks whether the record's first field, quoted or not, equals ``value``."""
    return f"""substring_index({text}, ',', 1) IN ('{value}', '"{value}"')"""
