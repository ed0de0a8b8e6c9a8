"""Approximate metrics computed from sketches and other bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    year,
)

from pacehouse.functions.dates import week_start
from pacehouse.functions.geo import grid_cell, has_valid_coordinates
from pacehouse.functions.measures import is_dated, is_run
from pacehouse.operators.joins import with_totals
from pacehouse.warehouse import Warehouse

# 2**14 hashes per sketch: exact up to that many athletes, and 0.8% standard error beyond.
SKETCH_BITS = 14
# Percentiles have a relative rank error of at most 1 / 1000.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (10, 50, 90, 99)
PERCENTILE_METRICS = ("distance", "average_speed", "kudos_count")


def weekly_athlete_sketches(activities: DataFrame) -> DataFrame:
    """Build a theta sketch of athlete ids for each sport and week.

    A union of these sketches retains the smallest hashes, so its estimate depends only on the set
    of active athletes and is unaffected by duplicates or row order.
    """
    return (
        activities.filter(col("type").isNotNull() & is_dated())
        .groupBy("type", week_start("start_date").alias("week_start"))
        .agg(
            count("*").alias("activity_count"),
            theta_sketch_agg("athlete_id", SKETCH_BITS).alias("athletes"),
        )
    )


def estimate_rolling_active_athletes(
    sketches: DataFrame, window_weeks: Sequence[int] = (1, 4, 52)
) -> DataFrame:
    """Merge weekly sketches to estimate distinct athletes in rolling windows ending each week."""
    by_week = Window.partitionBy("type").orderBy("day_number")

    def estimate_athletes(num_weeks: int) -> Column:
        window = by_week.rangeBetween(-7 * (num_weeks - 1), 0)
        merged_sketch = theta_union_agg("athletes", SKETCH_BITS).over(window)
        return theta_sketch_estimate(merged_sketch).alias(f"athletes_{num_weeks}w")

    return sketches.withColumn("day_number", unix_date("week_start")).select(
        "type", "week_start", "activity_count", *map(estimate_athletes, window_weeks)
    )


def run_percentiles(
    activities: DataFrame, metrics: Sequence[str] = PERCENTILE_METRICS
) -> DataFrame:
    """Estimate run metric percentiles by year and workout type, using mergeable summaries."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def summarize_metric(metric: str) -> Column:
        quantiles = percentile_approx(
            col(metric).cast("double"), probabilities, PERCENTILE_ACCURACY
        )
        return struct(count(metric).alias("values"), quantiles.alias("at")).alias(
            metric
        )

    return (
        activities.filter(is_run() & is_dated())
        .groupBy(year("start_date").alias("activity_year"), "workout_type")
        .agg(*map(summarize_metric, metrics))
        .unpivot(["activity_year", "workout_type"], list(metrics), "metric", "summary")
        .filter("summary.values > 0")
        .selectExpr(
            "activity_year",
            "workout_type",
            "metric",
            "summary.values AS value_count",
            *(
                f"summary.at[{i}] AS p{percentile}"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def busiest_cells(
    activities: DataFrame, cells_per_degree: int = 16, share_denominator: int = 200
) -> DataFrame:
    """Return the grid cells containing at least ``1 / share_denominator`` of the geolocated rows.

    The grid bounds the number of counters and they are combined map-side, so exact counts cost
    about the same as a sketch.
    """
    cell_counts = (
        activities.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(count("*").alias("estimated_rows"))
    )
    total = cell_counts.agg(F.sum("estimated_rows").alias("total_rows"))
    return with_totals(cell_counts, total).filter(
        col("estimated_rows") * share_denominator >= col("total_rows")
    )


def approx_active_athletes(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate active athletes per sport over rolling 1-, 4- and 52-week windows.

    The weekly sketches are stored, so other windows can be estimated without rescanning activities.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    sketches = weekly_athlete_sketches(warehouse.activities())
    return estimate_rolling_active_athletes(
        warehouse.store("weekly_athlete_sketches", sketches)
    )


def approx_run_percentiles(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate yearly percentiles of run distance, speed and kudos for each workout type."""
    return run_percentiles(Warehouse(spark, sf_dir, root).activities())


def approx_busiest_cells(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Find the grid cells where at least 0.5% of geolocated activities start."""
    return busiest_cells(Warehouse(spark, sf_dir, root).activities())
