"""Week-over-week kudos trends. Window functions run over weekly totals, never raw activities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, try_divide, weekofyear, when

from pacehouse.functions.dates import in_year, week_start
from pacehouse.functions.measures import is_dated, is_run, coalesce_zero, sum_or_zero
from pacehouse.functions.stats import rounded_percent
from pacehouse.warehouse import Warehouse

DEFAULT_YEAR = 2022


def weekly_kudos_change(
    activities: DataFrame, year: int, week_col: str, week_expr: Column
) -> DataFrame:
    """Compare each workout type's weekly kudos in ``year`` with its previous week that had runs.

    The percent change is 0 when there is no baseline to compare with.
    """
    total = col("total_kudos")
    previous = col("previous_week_total_kudos")
    return (
        activities.filter(is_run() & in_year("start_date", year))
        .groupBy(week_expr.alias(week_col), "workout_type")
        .agg(F.sum("kudos_count").alias("total_kudos"))
        .withColumn(
            "previous_week_total_kudos",
            lag(total).over(Window.partitionBy("workout_type").orderBy(week_col)),
        )
        .withColumn(
            "percent_kudos_change",
            coalesce_zero(rounded_percent(total - previous, previous)),
        )
    )


def athlete_kudos_change(activities: DataFrame) -> DataFrame:
    """Compare weekly kudos per athlete and workout type with the previous calendar week."""
    window = Window.partitionBy("athlete_id", "workout_type").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(window)) == 7
    total = col("total_kudos")
    previous = col("previous_week_kudos")
    return (
        activities.filter(is_run() & is_dated())
        .groupBy(
            "athlete_id", "workout_type", week_start("start_date").alias("week_start")
        )
        .agg(sum_or_zero("kudos_count").alias("total_kudos"))
        .withColumn(
            "previous_week_kudos",
            coalesce_zero(when(is_consecutive, lag(total).over(window))),
        )
        .withColumn("percent_change", try_divide((total - previous) * 100.0, previous))
    )


def weekly_kudos_change_by_week_number(
    spark: SparkSession, sf_dir: str, root: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the percent change in a year's weekly run kudos per workout type, by ISO week number.

    Early January can have the same week number as late December, in which case both are aggregated
    into one row.
    """
    activities = Warehouse(spark, sf_dir, root).activities()
    return weekly_kudos_change(
        activities, year, "week_of_year", weekofyear("start_date")
    )


def weekly_kudos_change_by_week_start(
    spark: SparkSession, sf_dir: str, root: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the percent change in a year's weekly run kudos per workout type, by week start."""
    activities = Warehouse(spark, sf_dir, root).activities()
    return weekly_kudos_change(activities, year, "week_start", week_start("start_date"))


def athlete_weekly_kudos_change(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report each athlete's week-over-week change in run kudos across all years."""
    return athlete_kudos_change(Warehouse(spark, sf_dir, root).activities())
