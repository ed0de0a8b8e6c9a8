"""Training data selection and point-in-time athlete history features for runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, try_divide, weekday, when

from pacehouse.functions.dates import MICROS_PER_HOUR, epoch_micros
from pacehouse.functions.measures import (
    METRES_PER_MILE,
    has_id,
    is_dated,
    is_run,
    kudos_partial_aggs,
    coalesce_zero,
)
from pacehouse.operators.joins import lookup, union_by_name
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.reuse import materialized
from pacehouse.quality.duplicates import find_duplicate_ids
from pacehouse.warehouse import Warehouse

# Runs on or after this date are held out of training.
TEST_START_DATE = date(2022, 10, 1)
RECENT_HOURS = 28 * 24


def unambiguous_runs(activities_df: DataFrame) -> DataFrame:
    """Return runs with a start date and a non-null id that is unique across all activities."""
    with_id_df = activities_df.filter(has_id())
    runs_df = with_id_df.filter(is_run() & is_dated())
    return lookup(
        runs_df, materialized(find_duplicate_ids(with_id_df)), ["id"], "left_anti"
    )


def clipped_log_sql(value_sql: str, lower: float, baseline: float, upper: float) -> str:
    """Build SQL for ln(value / baseline), clipping the value to bound outliers. Null maps to 0."""
    imputed_sql = f"coalesce(double({value_sql}), {baseline}D)"
    return f"ln(least(greatest({imputed_sql}, {lower}D), {upper}D) / {baseline}D)"


def add_history_features(runs_df: DataFrame) -> DataFrame:
    """Add cumulative, rolling and rest-time features from each athlete's strictly earlier runs.

    Runs with the same start time are pre-aggregated. Each group gets an expiry event that subtracts
    it from the rolling totals, so one cumulative pass per athlete computes every feature. Athletes
    with many runs are split into blocks to mitigate skew.
    """
    keys = ["athlete_id", "micros"]
    timestamped_df = runs_df.withColumn("micros", epoch_micros(col("start_date")))
    starts_df = materialized(timestamped_df.groupBy(*keys).agg(*kudos_partial_aggs()))
    expiry_df = starts_df.select(
        "athlete_id",
        (col("micros") + RECENT_HOURS * MICROS_PER_HOUR).alias("micros"),
        *(col(name).alias(f"old_{name}") for name in ("kudos_sum", "kudos_values")),
    )
    events_df = union_by_name(starts_df, expiry_df).withColumn(
        "is_end", isnull("activity_count")
    )
    sum_aggs = {
        name: (F.sum, col(name)) for name in events_df.drop(*keys, "is_end").columns
    }
    cumulative_df = with_preceding_aggregates(
        with_balanced_blocks(events_df, ["athlete_id"], ["micros"]),
        ["athlete_id"],
        ["micros", "is_end"],
        last_micros=(F.max, when(~col("is_end"), col("micros"))),
        **sum_aggs,
    )

    def rolling_sum(name: str) -> Column:
        return col(name) - coalesce_zero(f"old_{name}")

    history_df = cumulative_df.filter("NOT is_end").select(
        *keys,
        coalesce_zero("activity_count").alias("earlier_runs"),
        try_divide("kudos_sum", "kudos_values").alias("earlier_avg_kudos"),
        try_divide(rolling_sum("kudos_sum"), rolling_sum("kudos_values")).alias(
            "recent_avg_kudos"
        ),
        ((col("micros") - col("last_micros")) / MICROS_PER_HOUR).alias("rest_hours"),
    )
    return lookup(timestamped_df, history_df, keys).drop("micros")


def build_run_features(activities_df: DataFrame) -> DataFrame:
    """Build one row per run with its label, run-level features and athlete history features."""
    miles = col("distance") / METRES_PER_MILE
    pace = when(col("distance") > 0, try_divide("moving_time", miles))
    features_df = unambiguous_runs(activities_df).select(
        "id",
        "athlete_id",
        "kudos_count",
        "start_date",
        (weekday("start_date") + 1).alias("start_weekday"),
        miles.alias("miles"),
        pace.alias("seconds_per_mile"),
        length("name").alias("name_length"),
    )
    return add_history_features(features_df).drop("start_date")


def kudos_model_features(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the feature table for kudos prediction and return the stored table.

    History features use only runs that start strictly earlier, so later runs never change them.
    Rolling features use a 28-day window.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return warehouse.store("kudos_features", build_run_features(warehouse.activities()))
