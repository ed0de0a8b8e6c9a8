"""Anomaly detection for activities that look mis-recorded, mislabelled or inflated.

Baselines are computed at two levels. The sport baseline is the median and spread of each signal,
both robust to outliers. The athlete baseline is the athlete's typical z-score within the sport.
A signal is flagged only if it is an outlier against both, so a fast runner is not a false positive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lower,
    max_by,
    nullif,
    percentile,
    sequence,
    struct,
    trim,
    when,
)

from pacehouse.operators.joins import lookup, union_with_source, with_totals
from pacehouse.operators.reuse import materialized, with_derived_columns
from pacehouse.quality.rules import VALUE_RULES
from pacehouse.warehouse import Warehouse

MIS_RECORDED = "mis_recorded"
MISLABELLED = "mislabelled"
INFLATED = "inflated"


class Signal(NamedTuple):
    """A positive metric, compared on a log scale, and the labels for its high and low outliers."""

    value: str
    if_high: str
    if_low: str | None = None


SIGNALS = {
    "speed": Signal("average_speed + 0.1", INFLATED, MIS_RECORDED),
    "distance": Signal("distance + 100", INFLATED, MIS_RECORDED),
    "duration": Signal("moving_time + 60", INFLATED, MIS_RECORDED),
    "elapsed": Signal("elapsed_time + 60", MIS_RECORDED),
    "climb": Signal("double(total_elevation_gain) + 10", INFLATED),
    "pulse": Signal("average_heartrate + 1", MIS_RECORDED, MIS_RECORDED),
    "kudos": Signal("kudos_count + 2D", INFLATED),
}
# Signals used to distinguish between sports.
PRIMARY_SIGNALS = ("speed", "distance", "duration")

CONSISTENCY_RULES = {
    **{
        rule: VALUE_RULES[rule]
        for rule in (
            "negative_measure",
            "moving_over_elapsed",
            "pulse_order",
            "speed_order",
        )
    },
    "distance_without_time": "distance > 0 AND moving_time = 0",
    "distance_against_speed": "abs(distance - average_speed * moving_time) > 0.25 * distance + 100",
}

# Z-score thresholds against the sport baseline and the athlete baseline.
SPORT_OUTLIER_THRESHOLD = 3
ATHLETE_OUTLIER_THRESHOLD = 5
# Z-scores are clipped to this magnitude when computing an athlete baseline.
MAX_INFLUENCE = 4
# Prior weight, in activities, for shrinking an athlete baseline towards the sport baseline.
PRIOR_ACTIVITIES = 3
# Prior weight, in observations, for shrinking a sport's spread towards the pooled spread.
PRIOR_VALUES = 10
MIN_LOG_SPREAD = 0.05
BINS_PER_LOG_UNIT = 200
# A row is compared only with sports whose speed range overlaps its speed band.
BANDS_PER_LOG_UNIT = 4

_NORMAL_INTERQUARTILE_RANGE = 1.349


def sport_norms(activities: DataFrame) -> DataFrame:
    """Compute each sport's most common spelling, row count, and per-signal centre and spread.

    Quartiles come from a histogram with 0.5% wide bins, which is aggregated map-side and does not
    depend on row order. Every sport gets a baseline, regardless of its row count.
    """
    with_sport = _with_sport(activities).filter(isnotnull("sport"))
    bins = ", ".join(
        f"floor(ln({s.value}) * {BINS_PER_LOG_UNIT})" for s in SIGNALS.values()
    )
    histogram = (
        with_sport.selectExpr("sport", f"posexplode(array({bins})) AS (signal, bin)")
        .groupBy("sport", "signal", "bin")
        .count()
    )

    def signal_stats(index: int) -> Column:
        value = when(col("signal") == index, (col("bin") + 0.5) / BINS_PER_LOG_UNIT)
        quartiles = percentile(value, [0.25, 0.5, 0.75], col("count"))
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_INTERQUARTILE_RANGE
        size = F.sum(when(value.isNotNull(), col("count"))).alias("size")
        return struct(quartiles[1].alias("centre"), spread.alias("spread"), size)

    def smoothed_stats_sql(name: str) -> str:
        total = f"{name}.size * {name}.spread + {PRIOR_VALUES} * pooled_{name}"
        spread = (
            f"greatest(({total}) / ({name}.size + {PRIOR_VALUES}), {MIN_LOG_SPREAD}D)"
        )
        return f"struct({name}.centre, {spread} AS spread) AS sport_{name}"

    stats = histogram.groupBy("sport").agg(
        *(signal_stats(i).alias(name) for i, name in enumerate(SIGNALS))
    )
    stats = materialized(stats)
    mean_spread = "sum({0}.size * {0}.spread) / sum({0}.size) AS pooled_{0}"
    pooled = stats.selectExpr(*map(mean_spread.format, SIGNALS))
    baselines = with_totals(stats, pooled).selectExpr(
        "sport", *map(smoothed_stats_sql, SIGNALS)
    )
    spellings = (
        with_sport.groupBy("sport", "type")
        .count()
        .groupBy("sport")
        .agg(
            max_by("type", struct("count", "type")).alias("usual_type"),
            F.sum("count").alias("sport_rows"),
        )
    )
    return spellings.join(baselines, "sport")


def athlete_norms(activities: DataFrame, sport_baselines: DataFrame) -> DataFrame:
    """Compute the centre and spread of each athlete's z-scores within each sport."""
    agg_exprs = []
    for name in SIGNALS:
        z = f"z_{name}"
        clipped = f"if(abs({z}) > {MAX_INFLUENCE}, {MAX_INFLUENCE} * signum({z}), {z})"
        weight = f"(count({z}) + {PRIOR_ACTIVITIES})"
        centre = f"(sum({clipped}) / {weight})"
        mean_square = f"(sum({clipped} * {clipped}) + {PRIOR_ACTIVITIES}) / {weight}"
        spread = f"sqrt({mean_square} - {centre} * {centre})"
        agg_exprs.append(f"{centre} AS own_centre_{name}")
        agg_exprs.append(f"{spread} AS own_spread_{name}")
    scored = _add_sport_z_scores(activities, sport_baselines)
    return scored.groupBy("athlete_id", "sport").agg(*map(expr, agg_exprs))


def detect_suspects(
    activities: DataFrame, sport_baselines: DataFrame, athlete_baselines: DataFrame
) -> DataFrame:
    """Return the anomalous activities, with four additional columns.

    ``suspicion`` is mis_recorded, mislabelled or inflated. ``evidence`` lists all findings.
    ``score`` is their largest absolute z-score against the athlete baseline, or null if none has
    one. ``likely_type`` is the inferred sport of a mislabelled activity.

    Only the few rows that fail a sport-level or consistency check are joined to athlete baselines.
    """
    conditions = [f"abs(z_{name}) > {SPORT_OUTLIER_THRESHOLD}" for name in SIGNALS]
    conditions += [*CONSISTENCY_RULES.values(), "type != usual_type"]
    candidates = _add_sport_z_scores(activities, sport_baselines).filter(
        " OR ".join(f"({c})" for c in conditions)
    )
    joined = lookup(candidates, athlete_baselines, ["athlete_id", "sport"])
    flagged = with_derived_columns(joined, _anomaly_flags(), findings="it").filter(
        "size(findings) > 0"
    )

    is_speed_outlier = "arrays_overlap(findings.name, array('high_speed', 'low_speed'))"
    log_exprs = ", ".join(
        f"ln({SIGNALS[name].value}) AS {name}" for name in PRIMARY_SIGNALS
    )
    profile = expr(
        f"if(average_speed > 0 AND {is_speed_outlier}, struct({log_exprs}), NULL)"
    )
    flagged = materialized(flagged.withColumn("profile", profile))
    return (
        lookup(flagged, _infer_likely_sports(flagged, sport_baselines), ["profile"])
        .withColumn(
            "likely_type", coalesce("fitting_type", nullif("usual_type", "type"))
        )
        .selectExpr(
            *activities.columns,
            f"if(likely_type IS NULL, findings[0].kind, '{MISLABELLED}') AS suspicion",
            "array_join(findings.name, ',') AS evidence",
            "round(array_max(findings.score), 1) AS score",
            "likely_type",
        )
    )


def _with_sport(activities: DataFrame) -> DataFrame:
    return activities.withColumn("sport", lower(trim("type")))


def _z_score_sql(name: str, log_expr: str) -> str:
    return f"({log_expr} - sport_{name}.centre) / sport_{name}.spread AS z_{name}"


def _add_sport_z_scores(activities: DataFrame, sport_baselines: DataFrame) -> DataFrame:
    z_scores = (
        _z_score_sql(name, f"ln({signal.value})") for name, signal in SIGNALS.items()
    )
    return lookup(_with_sport(activities), sport_baselines, ["sport"]).selectExpr(
        "*", *z_scores
    )


def _anomaly_flags() -> Column:
    """Build an array of all findings for a row, with consistency violations first."""

    def finding_sql(
        condition: str, name: str, kind: str, score: str = "double(NULL)"
    ) -> str:
        entry = f"struct('{name}' AS name, '{kind}' AS kind, {score} AS score)"
        return f"if({condition}, array({entry}), array())"

    findings = [
        finding_sql(rule, name, MIS_RECORDED)
        for name, rule in CONSISTENCY_RULES.items()
    ]
    for name, signal in SIGNALS.items():
        athlete_z = (
            f"coalesce((z_{name} - own_centre_{name}) / own_spread_{name}, z_{name})"
        )
        for sign, side, kind in (
            ("", "high", signal.if_high),
            ("-", "low", signal.if_low),
        ):
            is_sport_outlier = f"{sign}z_{name} > {SPORT_OUTLIER_THRESHOLD}"
            is_outlier = f"{is_sport_outlier} AND {sign}{athlete_z} > {ATHLETE_OUTLIER_THRESHOLD}"
            if kind:
                findings.append(
                    finding_sql(is_outlier, f"{side}_{name}", kind, f"abs({athlete_z})")
                )
    findings.append(finding_sql("type != usual_type", "misspelt_type", MISLABELLED))
    return expr(f"concat({', '.join(findings)})")


def _infer_likely_sports(flagged: DataFrame, sport_baselines: DataFrame) -> DataFrame:
    """For each speed outlier's ``profile``, find the most likely sport in which it is an inlier.

    All sports are candidates, with a prior proportional to their row count.
    """
    margin = f"{SPORT_OUTLIER_THRESHOLD} * sport_speed.spread"
    bounds = (
        f"floor((sport_speed.centre {sign} {margin}) * {BANDS_PER_LOG_UNIT})"
        for sign in "-+"
    )
    sports_by_band = sport_baselines.withColumn(
        "band", explode(sequence(*map(expr, bounds)))
    )
    profiles = flagged.select("profile").filter(isnotnull("profile")).distinct()
    profiles_by_band = profiles.withColumn(
        "band", floor(col("profile.speed") * BANDS_PER_LOG_UNIT)
    )
    neg_log_likelihood = " + ".join(
        f"z_{s} * z_{s} / 2 + ln(sport_{s}.spread)" for s in PRIMARY_SIGNALS
    )
    best_match = F.min(
        expr(f"struct({neg_log_likelihood} - ln(sport_rows), usual_type)")
    )
    return (
        lookup(profiles_by_band, sports_by_band, ["band"], "inner")
        .selectExpr(
            "*", *(_z_score_sql(name, f"profile.{name}") for name in PRIMARY_SIGNALS)
        )
        .filter(
            " AND ".join(
                f"abs(z_{name}) < {SPORT_OUTLIER_THRESHOLD}" for name in PRIMARY_SIGNALS
            )
        )
        .groupBy("profile")
        .agg(best_match["usual_type"].alias("fitting_type"))
    )


def flag_suspect_activities(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Compute and store baselines from production, then flag suspects in production and staging."""
    warehouse = Warehouse(spark, sf_dir, root)
    sport_baselines = warehouse.store(
        "sport_norms", sport_norms(warehouse.activities())
    )
    athlete_baselines = warehouse.store(
        "athlete_norms", athlete_norms(warehouse.activities(), sport_baselines)
    )
    activities = union_with_source("table_name", warehouse.activity_tables())
    flagged = detect_suspects(activities, sport_baselines, athlete_baselines).select(
        *("table_name", "id", "athlete_id", "type", "start_date"),
        *("distance", "moving_time", "average_speed", "kudos_count"),
        *("suspicion", "evidence", "score", "likely_type"),
    )
    return warehouse.store("suspect_activities", flagged)
