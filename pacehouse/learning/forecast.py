"""Weekly activity count forecasts per athlete.

An athlete's level is a linear blend of exponentially weighted moving averages of log(1 + count),
with inactive weeks counted as 0. The blend weights are fitted across all athletes by backtesting
from earlier forecast origins (Mondays) against the counts observed since.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, expr, lit, sequence

from pacehouse.functions.dates import weeks_between
from pacehouse.learning.linear import fit_ridge, summed_products, weighted_sum_sql
from pacehouse.operators.reuse import materialized
from pacehouse.quality.history import athlete_weekly_rollup
from pacehouse.warehouse import Warehouse

DEFAULT_FIRST_WEEK = date(2022, 12, 5)
# Weekly decay factors: the fraction of an observation's weight retained each week.
DECAYS = (0.5, 0.8, 0.95)
# Number of earlier forecast origins, one horizon apart, used to fit the blend weights.
BACKTEST_PERIODS = 6
RIDGE_PENALTY = 0.01
# Cap on the log-scale level that keeps forecasts finite for any weights.
MAX_LEVEL = 40

_LEVEL_COLUMNS = [f"level_{i}" for i in range(len(DECAYS))]
# An athlete who has been inactive for six weeks may have churned, regardless of their level.
_ABSENCE_SQL = f"{_LEVEL_COLUMNS[-1]} * least(idle_weeks, 6) / 6"
_FEATURES = [*_LEVEL_COLUMNS, "absence"]
_UNIFORM_BLEND_WEIGHTS = [0.0, *(1 / len(DECAYS) for _ in DECAYS), 0.0]


def forecast_counts(
    activities_df: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast ``horizon`` weeks starting at ``first_week`` (a Monday), using only earlier data.

    Each row includes the actual count and a naive baseline: the count for the week before
    ``first_week``.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    label_sql = (
        f"aggregate(following, 0D, (sum, count) -> sum + log1p(count)) / {horizon}"
    )
    examples_df = materialized(
        _build_forecast_examples(
            athlete_weekly_rollup(activities_df), first_week, horizon
        )
    ).selectExpr(
        "*",
        f"{_ABSENCE_SQL} AS absence",
        f"{label_sql} AS outcome",
        "rehearsal > 0 AS is_past",
    )
    grams = summed_products(
        examples_df.filter("is_past"), "is_past", [*_FEATURES, "outcome"]
    )
    weights = fit_ridge(grams[True], RIDGE_PENALTY) if grams else _UNIFORM_BLEND_WEIGHTS
    level_sql = f"least({weighted_sum_sql(_FEATURES)}, {MAX_LEVEL})"
    return (
        examples_df.filter("rehearsal = 0")
        .withColumn("weights", lit(weights))
        .selectExpr("*", "posexplode(following) AS (ahead, actual_count)")
        .select(
            "athlete_id",
            date_add(lit(first_week), col("ahead") * 7).alias("week_start"),
            "actual_count",
            "naive_count",
            expr(f"round(greatest(expm1({level_sql}), 0), 3)").alias("forecast_count"),
        )
    )


def _build_forecast_examples(
    weekly_df: DataFrame, first_week: date, horizon: int
) -> DataFrame:
    """Build one row per athlete and forecast origin, with prior levels and subsequent counts."""
    age = weeks_between("week_start", lit(first_week)) - col("rehearsal") * horizon - 1

    def count_sql(weeks_ago: int) -> str:
        return f"sum(if(age = {weeks_ago}, activity_count, 0))"

    # Normalize by the total weight of all weeks since the athlete's first, so inactive weeks count
    # as 0 without gap-filling rows.
    level_exprs = (
        f"sum(if(age >= 0, log1p(activity_count) * pow({decay}D, age), 0))"
        f" * (1 - {decay}D) / nullif(1 - pow({decay}D, max(age) + 1), 0) AS {name}"
        for name, decay in zip(_LEVEL_COLUMNS, DECAYS, strict=True)
    )
    agg_exprs = (
        *level_exprs,
        "min(if(age >= 0, age, NULL)) AS idle_weeks",
        f"{count_sql(0)} AS naive_count",
        f"array({', '.join(count_sql(-1 - step) for step in range(horizon))}) AS following",
    )
    return (
        weekly_df.withColumn(
            "rehearsal", explode(sequence(lit(0), lit(BACKTEST_PERIODS)))
        )
        .withColumn("age", age)
        .groupBy("athlete_id", "rehearsal")
        .agg(*map(expr, agg_exprs))
        .filter("idle_weeks IS NOT NULL")
    )


def forecast_weekly_volume(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    first_week: date = DEFAULT_FIRST_WEEK,
) -> DataFrame:
    """Forecast each athlete's next four weeks as an improved baseline for the volume check."""
    return forecast_counts(Warehouse(spark, sf_dir, root).activities(), first_week)
