"""Training load and activity streak reports.

Window functions run over daily or weekly aggregates per athlete, which bounds partition size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    min_by,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from pacehouse.functions.dates import SECONDS_PER_HOUR
from pacehouse.functions.measures import is_dated, sum_or_zero
from pacehouse.operators.joins import with_totals
from pacehouse.quality.history import athlete_weekly_rollup, latest_week
from pacehouse.warehouse import Warehouse


def training_load(activities: DataFrame) -> DataFrame:
    """Compare rolling 7-day hours with the 28-day weekly mean, per athlete and active day."""
    daily_window = Window.partitionBy("athlete_id").orderBy("day_number")

    def rolling_hours(days: int) -> Column:
        return (
            F.sum("seconds").over(daily_window.rangeBetween(1 - days, 0))
            / SECONDS_PER_HOUR
        )

    return (
        activities.filter(is_dated())
        .groupBy("athlete_id", to_date("start_date").alias("activity_day"))
        .agg(sum_or_zero("moving_time").alias("seconds"))
        .withColumn("day_number", unix_date("activity_day"))
        .select(
            "athlete_id",
            "activity_day",
            (col("seconds") / SECONDS_PER_HOUR).alias("day_hours"),
            rolling_hours(7).alias("hours_7d"),
            rolling_hours(28).alias("hours_28d"),
        )
        .withColumn("load_ratio", try_divide(4 * col("hours_7d"), col("hours_28d")))
    )


def streaks(activities: DataFrame) -> DataFrame:
    """Count each athlete's streaks of consecutive active weeks and find the longest and current.

    Uses gaps and islands: the week start minus its row number in weeks is constant within a streak.
    """
    row_number = F.row_number().over(
        Window.partitionBy("athlete_id").orderBy("week_start")
    )
    streaks_df = (
        athlete_weekly_rollup(activities)
        .withColumn("streak", date_sub("week_start", row_number * 7))
        .groupBy("athlete_id", "streak")
        .agg(
            count("*").alias("weeks"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        )
    )
    is_current = col("last_week") == col("latest_week")
    return (
        with_totals(streaks_df, latest_week(activities))
        .groupBy("athlete_id")
        .agg(
            F.sum("weeks").alias("active_weeks"),
            count("*").alias("streak_count"),
            F.max("weeks").alias("longest_weeks"),
            min_by("first_week", struct(-col("weeks"), "first_week")).alias(
                "longest_start"
            ),
            sum_or_zero(when(is_current, col("weeks"))).alias("current_weeks"),
        )
    )


def rolling_training_load(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each athlete's rolling 7-day and 28-day training load on every active day."""
    return training_load(Warehouse(spark, sf_dir, root).activities())


def activity_streaks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Find each athlete's longest and current streaks of consecutive active weeks.

    A streak is current if it includes the latest week in the entire table.
    """
    return streaks(Warehouse(spark, sf_dir, root).activities())
