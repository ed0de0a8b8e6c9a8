"""Weekly rollups and baselines used to check batches for drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp

from pacehouse.functions.dates import week_start
from pacehouse.functions.measures import (
    is_dated,
    kudos_partial_aggs,
    mean_kudos_from_partials,
)
from pacehouse.warehouse import Warehouse


def weekly_rollup(activities: DataFrame, *by: str) -> DataFrame:
    """Aggregate row counts and kudos per non-empty week. Undated rows group under a null week."""
    return (
        activities.groupBy(*by, week_start("start_date").alias("week_start"))
        .agg(*kudos_partial_aggs())
        .withColumn("avg_kudos", mean_kudos_from_partials())
    )


def get_production_weekly_rollup(warehouse: Warehouse) -> DataFrame:
    """Return the stored weekly rollup if it is up to date with production, or else recompute it."""
    rollup_table = warehouse.table("weekly_rollup")
    snapshot = warehouse.production.latest()
    if rollup_table.latest().batch and rollup_table.latest().change == snapshot.change:
        return rollup_table.read()
    return weekly_rollup(warehouse.production.rows_of(snapshot))


def weekly_baseline(rollup: DataFrame, *by: str) -> DataFrame:
    """Compute the unweighted mean and sample stddev of weekly counts and weekly mean kudos."""
    return rollup.groupBy(*by).agg(
        count("*").alias("history_weeks"),
        avg("activity_count").alias("count_mean"),
        stddev_samp("activity_count").alias("count_std"),
        avg("avg_kudos").alias("kudos_mean"),
        stddev_samp("avg_kudos").alias("kudos_std"),
    )


def athlete_weekly_rollup(activities: DataFrame) -> DataFrame:
    """Compute the weekly rollup per athlete, excluding undated rows."""
    return weekly_rollup(activities.filter(is_dated()), "athlete_id")


def athlete_baselines(activities: DataFrame) -> DataFrame:
    """Compute the weekly baseline per athlete."""
    return weekly_baseline(athlete_weekly_rollup(activities), "athlete_id")


def latest_week(activities: DataFrame) -> DataFrame:
    """Return a single row with the start (Monday) of the latest week that has activities."""
    return activities.agg(week_start(F.max("start_date")).alias("latest_week"))


def weekly_activity_history(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """List the weekly counts and mean kudos used by the drift checks, to debug a failure."""
    rollup = weekly_rollup(Warehouse(spark, sf_dir, root).activities())
    return rollup.select("week_start", "activity_count", "avg_kudos")
