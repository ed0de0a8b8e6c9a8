"""Workout type classification: train on tagged runs and predict the type of untagged runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, avg, col, expr, lit, struct, when

from pacehouse.functions.dates import timestamp_ntz_literal
from pacehouse.learning.features import (
    TEST_START_DATE,
    clipped_log_sql,
    unambiguous_runs,
)
from pacehouse.learning.linear import (
    fit_linear_discriminant,
    summed_products,
    weighted_sum_sql,
)
from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import materialized
from pacehouse.warehouse import Warehouse

# Default run, race, long run and workout.
TAGS = ["0", "1", "2", "3"]

RUN_FEATURES = {
    "length": clipped_log_sql("distance", 1000, 8000, 60000),
    "pace": clipped_log_sql("average_speed", 1.5, 3, 6),
    "surges": clipped_log_sql("try_divide(max_speed, average_speed)", 1, 1.3, 2.5),
    "pauses": clipped_log_sql(
        "try_divide(elapsed_time, moving_time) - 1", 0.001, 0.06, 1
    ),
    "pulse": clipped_log_sql("average_heartrate", 90, 145, 200),
    "pulse_range": clipped_log_sql("max_heartrate - average_heartrate", 4, 15, 50),
    "medals": clipped_log_sql("achievement_count + 1D", 1, 1, 50),
    "company": clipped_log_sql("athlete_count", 1, 1, 500),
    "applause": clipped_log_sql("kudos_count + 1D", 1, 7, 500),
    "weekend": "if(weekday(start_date) > 4, 1D, 0D)",
}
# What counts as a long run depends on the athlete, so add per-athlete means of these features.
BASELINE_FEATURES = {
    f"usual_{name}": name for name in ("length", "pace", "pulse", "applause")
}
FEATURES = [*RUN_FEATURES, *BASELINE_FEATURES]
RIDGE_PENALTY = 0.001


def infer_tags(activities: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Predict tags for untagged runs, and for tagged runs on or after ``test_from``.

    The model is a linear discriminant trained on tagged runs before that date. It uses uniform
    class priors, so rare classes such as races are detected as reliably as default runs.
    """
    tag = col("workout_type")
    role = (
        when(tag.isNull(), "untagged")
        .when(
            tag.isin(TAGS) & (col("start_date") < timestamp_ntz_literal(test_from)),
            "train",
        )
        .when(tag.isin(TAGS), "test")
    )
    features = {name: expr(sql) for name, sql in RUN_FEATURES.items()}
    runs = unambiguous_runs(activities).withColumns({"row_role": role, **features})
    baselines = runs.groupBy("athlete_id").agg(
        *(avg(BASELINE_FEATURES[name]).alias(name) for name in BASELINE_FEATURES)
    )
    examples = lookup(runs, materialized(baselines), ["athlete_id"])

    is_training = col("row_role") == "train"
    predicted = _fit_classifier(examples.filter(is_training)).alias("predicted_type")
    return examples.filter(~is_training).select("id", "row_role", tag, predicted)


def _fit_classifier(train_df: DataFrame) -> Column:
    """Fit the model and return the top-scoring tag, or the default run tag if there is no data."""
    products = summed_products(train_df, "workout_type", FEATURES)
    if not products:
        return lit(TAGS[0])
    scores = []
    for tag, weights in sorted(
        fit_linear_discriminant(products, RIDGE_PENALTY).items()
    ):
        weights_sql = f"array({', '.join(f'{weight!r}D' for weight in weights)})"
        score = expr(weighted_sum_sql(FEATURES, weights_sql))
        scores.append(struct(score.alias("score"), lit(tag).alias("tag")))
    return array_max(array(*scores))["tag"]


def infer_workout_type(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Predict the workout type for untagged runs and for a test set of recent tagged runs."""
    return infer_tags(Warehouse(spark, sf_dir, root).activities(), test_from)
