"""Parse pipe-delimited export records into typed activity rows or rejection reasons.

A field that starts with a quote must end at its closing quote, and embedded quotes are escaped by
doubling. Backslashes are literal, whitespace is not trimmed, and empty fields are null. A record is
valid if its quoting is well-formed and it has 24 fields that each match their column's type.

Spark's CSV parser is fast, but it silently repairs malformed quoting and cannot report which field
is invalid. It is therefore the fast path for plain lines (unquoted, with simple values), which are
the vast majority. All other lines are validated field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, get, isnull, lit, when

from pacehouse.operators.reuse import spread, with_derived_columns
from pacehouse.schema import (
    ACTIVITY_COLUMNS,
    DOUBLE,
    INT,
    RECORD_SCHEMA,
    DECIMAL_10_1,
    TEXT,
    UTC_TIMESTAMP,
)
from pacehouse.sources.values import (
    DATE_PATTERN,
    TIME_PATTERN,
    matches_sql,
    cast_field_sql,
)

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

# Digit counts are capped so that numbers in a plain line cannot overflow.
_PLAIN_FIELD_PATTERNS = {
    TEXT: r"[^|]*+",
    INT: r"\d{0,9}+",
    DOUBLE: r"(?:-?\d{1,99}+(?:\.\d++)?+)?+",
    DECIMAL_10_1: r"(?:-?\d{1,8}+(?:\.\d++)?+)?+",
    UTC_TIMESTAMP: f"{DATE_PATTERN} {TIME_PATTERN}",
}
_PLAIN_LINE_PATTERN = r"\|".join(
    _PLAIN_FIELD_PATTERNS[field.dataType] for field in RECORD_SCHEMA
)
# A plain line also has no quotes and no U+FFFF, which the CSV parser treats as end of input.
_IS_PLAIN_SQL = rf"""
    NOT contains(line, '"') AND NOT contains(line, '\uffff')
    AND {matches_sql("line", _PLAIN_LINE_PATTERN)}"""

_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!")[^|]*+)'
_HAS_VALID_QUOTING_SQL = matches_sql(
    "line", rf"{_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+"
)

# Splits a line into unquoted fields, or returns null if its quoting is malformed.
_SPLIT_FIELDS_SQL = rf"""
    CASE WHEN NOT contains(line, '"') THEN split(line, r'\|')
         WHEN {_HAS_VALID_QUOTING_SQL} THEN transform(
             regexp_extract_all(concat(line, '|'), r'({_FIELD_PATTERN})\|'),
             field -> if(startswith(field, '"'),
                         replace(substr(field, 2, length(field) - 2), '""', '"'),
                         field))
    END"""

_REJECT_REASON_SQL = f"""
    CASE WHEN is_plain THEN NULL
         WHEN line = '' THEN 'blank'
         WHEN fields IS NULL THEN 'quoting'
         WHEN size(fields) != {len(RECORD_SCHEMA)} THEN 'field_count'
         WHEN misfit IS NOT NULL THEN 'bad_value' END"""


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into activity fields and add ``reason``, ``bad_column`` and ``bad_text``.

    ``reason`` is null for valid records. The other two identify the first invalid field.
    The raw ``line`` is retained for rejected records only.
    """
    invalid_position = col("misfit")
    return (
        _with_parsed_values(spread(lines_df, "line_id"))
        .withColumn("misfit", _first_invalid_field_position())
        .withColumn("reason", expr(_REJECT_REASON_SQL))
        .withColumns(
            {
                "bad_column": get(lit(RECORD_SCHEMA.names), invalid_position),
                "bad_text": get("fields", invalid_position),
                "line": when(~is_valid_record(), col("line")),
            }
        )
        .drop("is_plain", "fields", "misfit")
    )


def is_valid_record() -> Column:
    """Check that a parsed record has no rejection reason."""
    return isnull("reason")


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid records with ``line_id``, ``export_date`` and the activity columns."""
    return parsed_df.filter(is_valid_record()).selectExpr(
        "line_id", "export_date", *ACTIVITY_COLUMNS
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records with their error details and raw text."""
    return parsed_df.filter(~is_valid_record()).select(
        "line_id",
        "export_date",
        "athlete_id",
        "reason",
        "bad_column",
        "bad_text",
        "line",
    )


def _with_parsed_values(lines_df: DataFrame) -> DataFrame:
    """Add the typed values, the ``is_plain`` flag and, for non-plain lines, the raw ``fields``."""
    csv_record = when(
        expr(_IS_PLAIN_SQL),
        from_csv("line", RECORD_SCHEMA.simpleString(), {"sep": "|"}),
    )
    # The regex checks only the format; detecting invalid calendar dates requires parsing.
    is_plain = "plain.start_date IS NOT NULL"
    field_exprs = {
        name: f"if(it IS NULL, plain.{name}, {cast_field_sql(f'get(it, {position})', RECORD_SCHEMA[name].dataType)})"
        for position, name in enumerate(RECORD_SCHEMA.names)
    }
    return with_derived_columns(
        lines_df.withColumn("plain", csv_record),
        expr(f"if({is_plain}, NULL, {_SPLIT_FIELDS_SQL})"),
        is_plain=is_plain,
        fields="it",
        **field_exprs,
    ).drop("plain")


def _first_invalid_field_position() -> Column:
    """Return the position of the first field that failed to cast, if the field count is correct."""
    when_clauses = " ".join(
        f"WHEN {field.name} IS NULL AND get(fields, {position}) != '' THEN {position}"
        for position, field in enumerate(RECORD_SCHEMA)
        if field.dataType != TEXT
    )
    return expr(
        f"if(size(fields) = {len(RECORD_SCHEMA)}, CASE {when_clauses} END, NULL)"
    )
