"""Drift checks on metric columns between a staged batch and production."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
)

from pacehouse.functions.dates import week_start
from pacehouse.functions.measures import is_dated, is_run, coalesce_zero
from pacehouse.functions.stats import within_limit, z_score
from pacehouse.operators.joins import union_by_name, union_with_source
from pacehouse.operators.ordered import with_preceding_aggregates
from pacehouse.operators.reuse import materialized
from pacehouse.schema import MEASURE_COLUMNS, TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse import Warehouse

DISTRIBUTION_METRICS = ("distance", "moving_time", "average_speed", "kudos_count")
# Critical value: the 90th percentile of the Kolmogorov distribution.
KS_LIMIT = 1.224
# Cumulative counts are computed in log-scale blocks that are about 0.1% wide.
BLOCKS_PER_LOG_UNIT = 1024


def score_mean_drift(
    production: DataFrame,
    staged: DataFrame,
    metrics: Sequence[str] = tuple(MEASURE_COLUMNS),
) -> DataFrame:
    """Compute the z-score of the staged mean against past weekly means, per sport and metric."""
    mean_aggs = [avg(col(metric).cast("double")).alias(metric) for metric in metrics]
    has_type = col("type").isNotNull()
    batch_means = (
        staged.filter(has_type)
        .groupBy("type")
        .agg(*mean_aggs)
        .unpivot("type", list(metrics), "metric", "batch_mean")
    )
    baselines = (
        production.filter(has_type & is_dated())
        .groupBy("type", week_start("start_date").alias("week_start"))
        .agg(*mean_aggs)
        .unpivot("type", list(metrics), "metric", "weekly_mean")
        .groupBy("type", "metric")
        .agg(
            count("weekly_mean").alias("history_weeks"),
            avg("weekly_mean").alias("history_mean"),
            stddev_samp("weekly_mean").alias("history_std"),
        )
    )
    return (
        batch_means.join(baselines, ["type", "metric"], "left")
        .select(
            *batch_means.columns,
            coalesce_zero("history_weeks").alias("history_weeks"),
            "history_mean",
            z_score("batch_mean", "history_mean", "history_std").alias("z_score"),
        )
        .withColumn("passed", within_limit("z_score"))
    )


def run_ks_tests(
    production: DataFrame,
    staged: DataFrame,
    metrics: Sequence[str] = DISTRIBUTION_METRICS,
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each metric, using the exact statistic.

    Equal values are counted map-side, and cumulative counts are computed in blocks by value range,
    so no single task sorts all values of a metric.
    """
    value = col("value")
    is_batch = col("is_batch")
    value_counts = materialized(
        union_with_source("is_batch", {True: staged, False: production})
        .unpivot("is_batch", list(metrics), "metric", "value")
        .filter(value.isNotNull())
        .groupBy("metric", "value")
        .agg(
            count_if(is_batch).alias("batch_here"),
            count_if(~is_batch).alias("history_here"),
        )
    )
    sample_sizes = value_counts.groupBy("metric").agg(
        F.sum("batch_here").alias("n"), F.sum("history_here").alias("m")
    )
    block = floor(signum(value) * log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)
    cumulative_counts = with_preceding_aggregates(
        value_counts.withColumn("block", block),
        ["metric"],
        ["value"],
        batch_below=(F.sum, col("batch_here")),
        history_below=(F.sum, col("history_here")),
    )
    batch_cdf = try_divide(coalesce_zero("batch_below") + col("batch_here"), col("n"))
    history_cdf = try_divide(
        coalesce_zero("history_below") + col("history_here"), col("m")
    )
    # Broadcast the sample sizes, which have only one row per metric.
    cdf_diffs = cumulative_counts.join(broadcast(sample_sizes), "metric").select(
        "metric", "n", "m", F.abs(batch_cdf - history_cdf).alias("gap")
    )

    all_metrics = create_small_dataframe(
        staged.sparkSession, zip(metrics), make_schema(metric=TEXT)
    )
    size_factor = sum(
        try_divide(lit(1.0), size) for size in ("batch_values", "history_values")
    )
    return (
        union_by_name(cdf_diffs, all_metrics)
        .groupBy("metric")
        .agg(
            coalesce_zero(F.max("n")).alias("batch_values"),
            coalesce_zero(F.max("m")).alias("history_values"),
            F.max("gap").alias("max_gap"),
        )
        .withColumn("threshold", KS_LIMIT * sqrt(size_factor))
        .withColumn("passed", within_limit("max_gap", col("threshold")))
    )


def all_metrics_drift(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run the weekly drift check per sport on all metric columns, not just kudos."""
    warehouse = Warehouse(spark, sf_dir, root)
    return score_mean_drift(warehouse.activities(), warehouse.staged())


def distribution_drift(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Test for distribution drift between running activities in staging and production.

    A metric passes if the maximum distance between the empirical CDFs is within the 90% threshold.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.activities()
    staged = warehouse.staged()
    return run_ks_tests(production.filter(is_run()), staged.filter(is_run()))
