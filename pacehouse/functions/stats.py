"""Z-score and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

# Critical value for a two-sided 90% interval of the standard normal distribution.
Z_SCORE_THRESHOLD = 1.645
# Magnitudes below this are treated as floating-point error.
EPSILON = 1e-9


def snap_to_zero(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with exactly 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def z_score(value_col: str, mean_col: str, stddev_col: str) -> Column:
    """Return the absolute z-score, or null if the standard deviation is null or near zero."""
    valid_stddev = when(col(stddev_col) >= EPSILON, col(stddev_col))
    return snap_to_zero(F.abs(col(value_col) - col(mean_col)) / valid_stddev)


def within_limit(score_col: str, limit: Column | float = Z_SCORE_THRESHOLD) -> Column:
    """Check that the score is at most ``limit``. Null scores evaluate to false."""
    return coalesce(col(score_col) <= limit, lit(False))


def round_to_bigint(value: Column) -> Column:
    """Round half away from zero to a bigint, tolerating floating-point error at ties.

    Overflow returns null, so that a single extreme value cannot fail the job.
    """
    return F.round(F.round(value, 9)).try_cast("bigint")


def round_to_tenths(value: Column) -> Column:
    """Round half away from zero to one decimal place, tolerating floating-point error at ties."""
    return F.round(F.round(value, 12), 1)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total for integers, or null if ``total`` is 0.

    Uses exact arithmetic to round half away from zero.
    """
    abs_part = F.abs(part).cast("decimal(30,0)")
    abs_total = F.abs(total).cast("decimal(30,0)")
    rounded = when(
        total != 0, call_function("div", abs_part * 200 + abs_total, abs_total * 2)
    )
    return when((part < 0) != (total < 0), -rounded).otherwise(rounded)
