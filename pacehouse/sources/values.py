"""SQL expression builders for strict string casts that return null on invalid input.

Spark's built-in casts are more lenient: they trim whitespace and accept 'NaN', '1f' or a bare date.
"""

from pyspark.sql.types import DataType

from pacehouse.schema import DOUBLE, INT, DECIMAL_10_1, TEXT, UTC_TIMESTAMP

INTEGER_PATTERN = r"-?\d++"
NUMBER_PATTERN = r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d"


def cast_field_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a raw field to ``data_type``. Empty or invalid fields become null."""
    # The decimal cast fails on long exponents even when the value rounds to zero.
    decimal_sql = tenths_sql(f"if(abs(double({expr})) < 0.01, '0', {expr})")
    return {
        TEXT: f"if({expr} = '', NULL, {expr})",
        INT: f"if({matches_sql(expr, INTEGER_PATTERN)}, try_cast({expr} AS int), NULL)",
        DOUBLE: f"if({matches_sql(expr, NUMBER_PATTERN)}, {finite_sql(f'double({expr})')}, NULL)",
        DECIMAL_10_1: f"if({matches_sql(expr, NUMBER_PATTERN)}, {decimal_sql}, NULL)",
        UTC_TIMESTAMP: parse_timestamp_sql(expr, f"{DATE_PATTERN} {TIME_PATTERN}"),
    }[data_type]


def finite_sql(expr: str) -> str:
    """Build SQL that returns a double if it is finite, and null otherwise (e.g. on overflow)."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def tenths_sql(expr: str) -> str:
    """Build SQL that casts to decimal(10,1), rounding half away from zero. Overflow yields null."""
    return f"try_cast({expr} AS {DECIMAL_10_1.simpleString()})"


def parse_timestamp_sql(expr: str, pattern: str) -> str:
    """Build SQL that parses a timestamp if it matches ``pattern`` and is a valid date and time."""
    timestamp_sql = f"try_cast(substr({expr}, 1, 19) AS timestamp_ntz)"
    return f"if({matches_sql(expr, pattern)}, {timestamp_sql}, NULL)"


def matches_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire string matches a regular expression."""
    return rf"{expr} RLIKE r'^{pattern}\z'"
