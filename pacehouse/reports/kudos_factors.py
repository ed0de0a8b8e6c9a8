"""Factors associated with kudos: workout type, time of day, title and effort metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    hour,
    isnotnull,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    try_divide,
    weekday,
    when,
    year,
)

from pacehouse.functions.measures import has_id, has_kudos, is_dated, is_run
from pacehouse.functions.stats import snap_to_zero
from pacehouse.functions.text import distinct_words
from pacehouse.functions.zones import to_local_time
from pacehouse.operators.joins import lookup
from pacehouse.warehouse import Warehouse

CORRELATED_METRICS = (
    "distance",
    "total_elevation_gain",
    "average_speed",
    "suffer_score",
    "achievement_count",
    "athlete_count",
)


def workout_averages(activities: DataFrame) -> DataFrame:
    """Compute mean run kudos and speed per workout type, ordered by mean kudos descending."""
    return (
        activities.filter(is_run())
        .groupBy("workout_type")
        .agg(
            avg("kudos_count").alias("average_kudos"),
            avg("average_speed").alias("average_speed"),
        )
        .orderBy(desc_nulls_first("average_kudos"))
    )


def local_hour_averages(activities: DataFrame) -> DataFrame:
    """Count runs and average kudos by local weekday (Monday = 1) and hour, both null if unknown."""
    return (
        activities.filter(is_run())
        .select(to_local_time("start_date", "timezone").alias("local"), "kudos_count")
        .groupBy(
            (weekday("local") + 1).alias("local_weekday"),
            hour("local").alias("local_hour"),
        )
        .agg(count("*").alias("run_count"), avg("kudos_count").alias("avg_kudos"))
    )


def best_liked_runs(activities: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` runs by kudos per athlete and year, breaking ties by lowest id.

    The rank filter lets Spark keep only each task's top rows per group before the window shuffle.
    """
    window = Window.partitionBy("athlete_id", "activity_year").orderBy(
        desc("kudos_count"), "id"
    )
    return (
        activities.filter(is_run() & has_id() & is_dated() & has_kudos())
        .groupBy("athlete_id", year("start_date").alias("activity_year"), "id")
        .agg(F.max("kudos_count").alias("kudos_count"))
        .withColumn("kudos_rank", row_number().over(window))
        .filter(col("kudos_rank") <= top_n)
        .select("athlete_id", "activity_year", "kudos_rank", "id", "kudos_count")
    )


def title_word_effects(activities: DataFrame, min_runs: int = 5) -> DataFrame:
    """For each word in run titles, compute the average difference from the athlete's mean kudos.

    Words are pre-aggregated per athlete, so the baselines join to totals, not individual runs.
    """
    runs = activities.filter(is_run() & has_kudos())
    baselines = runs.groupBy("athlete_id").agg(avg("kudos_count").alias("usual"))
    word_totals = (
        runs.withColumn("word", explode(distinct_words("name")))
        .groupBy("athlete_id", "word")
        .agg(count("*").alias("runs"), F.sum("kudos_count").alias("kudos"))
    )
    excess_kudos = F.sum(col("kudos") - col("runs") * col("usual"))
    return (
        lookup(word_totals, baselines, ["athlete_id"])
        .groupBy("word")
        .agg(
            F.sum("runs").alias("run_count"),
            count("*").alias("athletes"),
            (F.sum("kudos") / F.sum("runs")).alias("avg_kudos"),
            snap_to_zero(excess_kudos / F.sum("runs")).alias("avg_excess"),
        )
        .filter(col("run_count") >= min_runs)
    )


def correlations(
    activities: DataFrame, metrics: Sequence[str] = CORRELATED_METRICS
) -> DataFrame:
    """Compute Pearson correlation and OLS slope of run kudos on each metric, by workout type."""
    metric_values = activities.filter(is_run()).unpivot(
        ["workout_type", "kudos_count"],
        [col(metric).cast("double").alias(metric) for metric in metrics],
        "metric",
        "value",
    )
    pair = ("kudos_count", "value")
    # Floating-point error can give a constant column nonzero variance, so compare min and max.
    kudos, value = (when(has_kudos() & isnotnull("value"), col(name)) for name in pair)
    both_vary = (F.min(kudos) < F.max(kudos)) & (F.min(value) < F.max(value))
    moments = metric_values.groupBy("workout_type", "metric").agg(
        regr_count(*pair).alias("pair_count"),
        regr_sxx(*pair).alias("sxx"),
        regr_syy(*pair).alias("syy"),
        when(both_vary, regr_sxy(*pair)).alias("sxy"),
    )
    return moments.select(
        "workout_type",
        "metric",
        "pair_count",
        snap_to_zero(try_divide("sxy", sqrt("sxx") * sqrt("syy")), 1e-12).alias(
            "correlation"
        ),
        snap_to_zero(try_divide("sxy", "sxx"), 1e-12).alias("slope"),
    )


def average_kudos_by_workout(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report mean run kudos and speed per workout type, ordered by mean kudos descending."""
    return workout_averages(Warehouse(spark, sf_dir, root).activities())


def kudos_by_local_hour(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report run counts and mean kudos by weekday and hour, in each run's local time zone."""
    return local_hour_averages(Warehouse(spark, sf_dir, root).activities())


def top_runs_by_kudos(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """List the top three runs by kudos for each athlete and year."""
    return best_liked_runs(Warehouse(spark, sf_dir, root).activities())


def kudos_by_name_word(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Report kudos relative to athlete baselines for words in at least five run titles."""
    return title_word_effects(Warehouse(spark, sf_dir, root).activities())


def kudos_correlations(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Correlate kudos with distance, elevation gain, speed, effort, achievements and group size."""
    return correlations(Warehouse(spark, sf_dir, root).activities())
