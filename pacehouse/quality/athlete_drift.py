"""Drift checks against each athlete's own weekly history.

All baselines start from the weekly rollup, so downstream rows per athlete are bounded by the
number of weeks, regardless of how many activities the athlete has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from pacehouse.functions.dates import weeks_between
from pacehouse.functions.measures import coalesce_zero
from pacehouse.functions.stats import (
    EPSILON,
    Z_SCORE_THRESHOLD,
    snap_to_zero,
    within_limit,
    z_score,
)
from pacehouse.operators.joins import with_totals
from pacehouse.operators.reuse import with_derived_columns
from pacehouse.quality.history import (
    athlete_baselines,
    athlete_weekly_rollup,
    latest_week,
)
from pacehouse.warehouse import Warehouse


def score_batch_drift(production: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute z-scores for each athlete's staged row count and mean kudos."""
    batch_stats = staged.groupBy("athlete_id").agg(
        count("*").alias("staged_rows"), avg("kudos_count").alias("staged_avg_kudos")
    )
    return (
        batch_stats.join(athlete_baselines(production), "athlete_id", "left")
        .select(
            *batch_stats.columns,
            coalesce_zero("history_weeks").alias("history_weeks"),
            z_score("staged_rows", "count_mean", "count_std").alias("count_z"),
            z_score("staged_avg_kudos", "kudos_mean", "kudos_std").alias("kudos_z"),
        )
        .withColumns(
            {
                "count_passed": within_limit("count_z"),
                "kudos_passed": within_limit("kudos_z"),
            }
        )
    )


def score_volume_drift(production: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute the z-score of each known athlete's batch size, counting empty weeks as 0.

    No rows are generated for empty weeks: their variance contribution is derived from their count.
    """
    active_week_stats = (
        athlete_weekly_rollup(production)
        .groupBy("athlete_id")
        .agg(
            F.min("week_start").alias("first_week"),
            count("*").alias("active_weeks"),
            avg("activity_count").alias("active_mean"),
            var_pop("activity_count").alias("active_variance"),
        )
    )
    total_weeks = weeks_between("first_week", "latest_week") + 1
    active_weeks = col("active_weeks")
    active_mean = col("active_mean")
    empty_weeks = total_weeks - active_weeks
    mean = active_mean * active_weeks / total_weeks
    active_sum_squares = active_weeks * (
        col("active_variance") + (active_mean - mean) ** 2
    )
    stddev = sqrt(
        try_divide(active_sum_squares + empty_weeks * mean**2, total_weeks - 1)
    )
    return (
        with_totals(active_week_stats, latest_week(production))
        .join(staged.groupBy("athlete_id").count(), "athlete_id", "left")
        .select(
            "athlete_id",
            total_weeks.alias("history_weeks"),
            empty_weeks.alias("empty_weeks"),
            mean.alias("history_mean"),
            snap_to_zero(stddev).alias("history_std"),
            coalesce_zero("count").alias("staged_rows"),
        )
        .withColumn("z_score", z_score("staged_rows", "history_mean", "history_std"))
        .withColumn("passed", within_limit("z_score"))
    )


def backtest(production: DataFrame) -> DataFrame:
    """Compute z-scores for each athlete and week against an expanding window of prior weeks."""
    history_window = (
        Window.partitionBy("athlete_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_stats = athlete_weekly_rollup(production).withColumns(
        {
            "earlier_weeks": count("*").over(history_window),
            "count_mean": avg("activity_count").over(history_window),
            "count_std": stddev_samp("activity_count").over(history_window),
            "kudos_mean": avg("avg_kudos").over(history_window),
            "kudos_std": stddev_samp("avg_kudos").over(history_window),
        }
    )
    return weekly_stats.select(
        "athlete_id",
        "week_start",
        "activity_count",
        "avg_kudos",
        "earlier_weeks",
        z_score("activity_count", "count_mean", "count_std").alias("count_z"),
        z_score("avg_kudos", "kudos_mean", "kudos_std").alias("kudos_z"),
    ).withColumn(
        "alert", coalesce_zero(greatest("count_z", "kudos_z")) > Z_SCORE_THRESHOLD
    )


def sigma_clipped_baselines(
    production: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each athlete's weekly count baseline with iterative sigma clipping.

    Weekly counts are collected into one histogram per athlete, bounded by the number of weeks.
    Clipping runs within that row, so the job needs three shuffles regardless of the iteration
    count. Clipping removes whole bins, so the number of bins bounds the number of iterations.
    """
    histograms = (
        athlete_weekly_rollup(production)
        .groupBy("athlete_id", col("activity_count").alias("value"))
        .agg(count("*").alias("weeks"))
        .groupBy("athlete_id")
        .agg(
            sort_array(collect_list(struct("value", "weeks"))).alias("bins"),
            F.sum("weeks").alias("all_weeks"),
        )
    )

    def remove_outliers(state: Column, _bin: Column) -> Column:
        threshold = num_stddevs * coalesce_zero(state.deviation) + EPSILON
        inliers = F.filter(
            state.bins, lambda entry: F.abs(entry.value - state.mean) <= threshold
        )
        converged = size(inliers) == size(state.bins)
        return when(converged, state).otherwise(
            _histogram_with_stats(inliers, state.removals + 1)
        )

    clipped = aggregate(
        "bins", _histogram_with_stats(col("bins"), lit(0)), remove_outliers
    )
    return with_derived_columns(
        histograms,
        clipped,
        kept_weeks="it.weeks",
        removed_weeks="all_weeks - it.weeks",
        rounds="it.removals",
        baseline_mean="it.mean",
        baseline_std="it.deviation",
    ).drop("bins", "all_weeks")


def _histogram_with_stats(bins: Column, iterations: Column) -> Column:
    """Return a histogram with its count, mean and sample stddev (weighted Welford algorithm)."""

    def merge(acc: Column, entry: Column) -> Column:
        total_weeks = acc.weeks + entry.weeks
        delta = entry.value - acc.mean
        weight = entry.weeks / total_weeks
        return struct(
            total_weeks.alias("weeks"),
            (acc.mean + delta * weight).alias("mean"),
            (acc.squares + delta * delta * weight * acc.weeks).alias("squares"),
        )

    def finish(acc: Column) -> Column:
        return struct(
            bins.alias("bins"),
            iterations.alias("removals"),
            acc.weeks.alias("weeks"),
            acc.mean.alias("mean"),
            sqrt(try_divide(acc.squares, acc.weeks - 1)).alias("deviation"),
        )

    return aggregate(
        bins, expr("struct(0L AS weeks, 0D AS mean, 0D AS squares)"), merge, finish
    )


def athlete_drift_checks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Check each athlete's staged row count and mean kudos against their weekly history.

    The scores are appended to a results table and returned. A null score fails the check.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    scores = score_batch_drift(warehouse.activities(), warehouse.staged())
    batch_scores = scores.withColumn("batch", lit(warehouse.staged_batch().name))
    return warehouse.table("athlete_drift_results").append(batch_scores).drop("batch")


def volume_drift_with_empty_weeks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Check batch sizes with empty weeks counted as 0, to detect athletes with no staged rows.

    An athlete's history runs from their first week to the latest week in the whole table.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return score_volume_drift(warehouse.activities(), warehouse.staged())


def drift_check_backtest(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Backtest the count and kudos drift checks to see how often they would have alerted."""
    return backtest(Warehouse(spark, sf_dir, root).activities())


def clipped_drift_baseline(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Compute a baseline for the volume check that is robust to outliers.

    Weeks more than three standard deviations from the mean are removed until convergence.
    """
    return sigma_clipped_baselines(Warehouse(spark, sf_dir, root).activities())
