"""Monthly and yearly aggregates of running activities, overall and per athlete."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    last,
    month,
    stddev_samp,
    struct,
    when,
    year,
)

from pacehouse.functions.dates import SECONDS_PER_HOUR, month_start
from pacehouse.functions.measures import (
    METRES_PER_MILE,
    is_dated,
    is_run,
    coalesce_zero,
    total_hours,
    total_miles,
)
from pacehouse.functions.stats import round_to_tenths, round_to_bigint
from pacehouse.warehouse import Warehouse

ATHLETE_MONTH_KEY = ["athlete_id", "activity_month"]


def format_summary(totals_df: DataFrame, period_name: str) -> DataFrame:
    """Convert each period's unrounded totals to the dashboard's units and precision."""
    return totals_df.select(
        period_name,
        round_to_bigint(col("metres") / METRES_PER_MILE).alias("total_miles_ran"),
        round_to_bigint(col("seconds") / SECONDS_PER_HOUR).alias(
            "total_running_time_hours"
        ),
        round_to_bigint(col("climb")).alias("total_elevation_gain_meters"),
        col("people").alias("total_people_ran_with"),
        round_to_bigint(col("people_mean")).alias("avg_people_ran_with"),
        round_to_tenths(col("kudos_mean")).alias("avg_kudos"),
        round_to_tenths(col("kudos_std")).alias("std_kudos"),
    )


def running_summary(
    activities: DataFrame, period_name: str, period_col: Column
) -> DataFrame:
    """Aggregate the miles, hours, elevation gain, participants and kudos of runs by period."""
    totals_df = (
        activities.filter(is_run())
        .groupBy(period_col.alias(period_name))
        .agg(
            F.sum("distance").alias("metres"),
            F.sum("moving_time").alias("seconds"),
            F.sum("total_elevation_gain").alias("climb"),
            F.sum("athlete_count").alias("people"),
            avg("athlete_count").alias("people_mean"),
            avg("kudos_count").alias("kudos_mean"),
            stddev_samp("kudos_count").alias("kudos_std"),
        )
    )
    return format_summary(totals_df, period_name)


def monthly_summary(activities: DataFrame) -> DataFrame:
    """Return the running summary by month. Undated runs are grouped under a null month."""
    return running_summary(activities, "activity_month", month_start("start_date"))


def dated_runs_by_month(activities: DataFrame) -> DataFrame:
    """Filter to runs with a start date and add ``activity_month``."""
    runs_df = activities.filter(is_run() & is_dated())
    return runs_df.withColumn("activity_month", month_start("start_date"))


def athlete_monthly_totals(activities: DataFrame) -> DataFrame:
    """Aggregate runs by athlete and month, without rounding."""
    return (
        dated_runs_by_month(activities)
        .groupBy(*ATHLETE_MONTH_KEY)
        .agg(
            count("*").alias("run_count"),
            total_miles().alias("miles"),
            total_hours().alias("hours"),
            F.sum("total_elevation_gain").cast("double").alias("elevation_meters"),
            F.sum("athlete_count").alias("people"),
            avg("kudos_count").alias("avg_kudos"),
            stddev_samp("kudos_count").alias("std_kudos"),
        )
    )


def year_to_date(activities: DataFrame) -> DataFrame:
    """Compute year-to-date miles per athlete and month, and for the same month a year earlier."""
    monthly_df = (
        dated_runs_by_month(activities)
        .groupBy(*ATHLETE_MONTH_KEY)
        .agg(coalesce_zero(total_miles()).alias("miles"))
        .withColumn("year", year("activity_month"))
        .withColumn("month_number", col("year") * 12 + month("activity_month"))
        .repartition("athlete_id")
    )
    ytd_window = Window.partitionBy("athlete_id", "year").orderBy("month_number")
    prior_year_window = (
        Window.partitionBy("athlete_id")
        .orderBy("month_number")
        .rangeBetween(Window.unboundedPreceding, -12)
    )
    prior_row = last(struct("year", "ytd_miles")).over(prior_year_window)
    prior_ytd_miles = when(
        prior_row.year == col("year") - 1, prior_row.ytd_miles
    ).otherwise(0.0)
    return monthly_df.withColumn("ytd_miles", F.sum("miles").over(ytd_window)).select(
        *ATHLETE_MONTH_KEY,
        "miles",
        "ytd_miles",
        prior_ytd_miles.alias("previous_ytd_miles")
    )


def _as_statistics(summary_df: DataFrame) -> DataFrame:
    return (
        summary_df.drop("avg_kudos", "std_kudos")
        .withColumnRenamed("avg_people_ran_with", "average_people_ran_with")
        .orderBy(asc_nulls_last(summary_df.columns[0]))
    )


def monthly_statistics(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report rounded miles, hours, elevation gain and participants by month, undated runs last."""
    return _as_statistics(monthly_summary(Warehouse(spark, sf_dir, root).activities()))


def yearly_statistics(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report rounded miles, hours, elevation gain and participants by year, undated runs last."""
    activities = Warehouse(spark, sf_dir, root).activities()
    return _as_statistics(
        running_summary(activities, "activity_year", year("start_date"))
    )


def year_to_date_miles(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each athlete's year-to-date miles with the same period of the prior year."""
    return year_to_date(Warehouse(spark, sf_dir, root).activities())
