"""Filter predicates and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, try_divide

from pacehouse.functions.dates import SECONDS_PER_HOUR

METRES_PER_MILE = 1609
KUDOS_PARTIAL_COLUMNS = ("activity_count", "kudos_values", "kudos_sum")


def is_run() -> Column:
    """Check that the activity type is exactly 'Run'."""
    return col("type") == "Run"


def is_dated() -> Column:
    """Check that ``start_date`` is not null."""
    return isnotnull("start_date")


def has_id() -> Column:
    """Check that ``id`` is not null."""
    return isnotnull("id")


def has_kudos() -> Column:
    """Check that ``kudos_count`` is not null. A count of 0 passes."""
    return isnotnull("kudos_count")


def total_miles() -> Column:
    """Sum distance in miles, returning null if there are no non-null values."""
    return F.sum("distance") / METRES_PER_MILE


def total_hours() -> Column:
    """Sum moving time in hours, returning null if there are no non-null values."""
    return F.sum("moving_time") / SECONDS_PER_HOUR


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def kudos_partial_aggs() -> list[Column]:
    """Return additive partial aggregates: row count, non-null kudos count and kudos sum."""
    return [
        count("*").alias("activity_count"),
        count("kudos_count").alias("kudos_values"),
        sum_or_zero("kudos_count").alias("kudos_sum"),
    ]


def merge_kudos_partials() -> list[Column]:
    """Roll up `kudos_partial_aggs` columns to a coarser grain."""
    return [F.sum(col_name).alias(col_name) for col_name in KUDOS_PARTIAL_COLUMNS]


def mean_kudos_from_partials() -> Column:
    """Compute mean kudos from `kudos_partial_aggs` columns, or null if there are no values."""
    return try_divide("kudos_sum", "kudos_values")
