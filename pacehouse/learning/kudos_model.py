"""Training, scoring and evaluation of the kudos prediction model.

Effects on kudos are multiplicative: an athlete's following sets the baseline, and a race or long
run scales it. The model is therefore linear in log(1 + kudos), with a per-athlete intercept
(``level``) and shared feature weights. The weights are fitted on within-athlete variation, so
popular accounts and mass duplicates cannot bias them. A scored run's own kudos and comments are
never used as features.

Models are stored in a table keyed by model number: one row per athlete, plus one with the
``weights`` and mean intercept. Athlete rows grow with the data, so they are joined and never
collected to the driver.
"""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)
from pyspark.sql.types import ArrayType

from pacehouse.functions.dates import timestamp_ntz_literal
from pacehouse.functions.measures import has_kudos
from pacehouse.learning.features import (
    TEST_START_DATE,
    clipped_log_sql,
    unambiguous_runs,
)
from pacehouse.learning.linear import (
    fit_ridge,
    summed_products,
    weighted_sum_sql,
    center_within_groups,
)
from pacehouse.operators.joins import lookup, union_by_name, with_totals
from pacehouse.operators.reuse import materialized
from pacehouse.parallel import run_concurrently
from pacehouse.schema import DOUBLE, INT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse import Warehouse
from pacehouse.warehouse.history import explode_versions, decode_versions

FEATURES = {
    "length": clipped_log_sql("distance", 500, 8000, 60000),
    "pace": clipped_log_sql("average_speed", 1.5, 3, 6),
    "medals": clipped_log_sql("achievement_count + 1D", 1, 1, 50),
    "company": clipped_log_sql("athlete_count", 1, 1, 500),
    "weekend": "if(weekday(start_date) > 4, 1D, 0D)",
    "stock_title": "if(endswith(name, ' Run'), 1D, 0D)",
    "race": "if(workout_type = '1', 1D, 0D)",
    "workout": "if(workout_type = '3', 1D, 0D)",
}
LABEL = "log1p(greatest(kudos_count, 0))"
# Upper bound on the label, based on the largest value that kudos_count can hold.
MAX_LABEL = 22
RIDGE_PENALTY = 0.001
# Pseudo-count of runs used to shrink each athlete's intercept towards the mean intercept.
PRIOR_RUNS = 0.5

_TERMS = {**FEATURES, "label": LABEL}
_WEIGHTS_SCHEMA = make_schema(model=INT, weights=ArrayType(DOUBLE))


def train(runs_df: DataFrame) -> DataFrame:
    """Fit any number of models in two passes over the data.

    ``held_by`` encodes the model numbers whose training sets include the run. Models with no
    labelled runs produce no rows.
    """
    examples_df = runs_df.filter(has_kudos()).selectExpr(
        "held_by", "athlete_id", *(f"{sql} AS {name}" for name, sql in _TERMS.items())
    )
    grams, means_df = run_concurrently(
        runs_df.sparkSession,
        partial(summed_products, examples_df, "held_by", list(_TERMS)),
        partial(materialized, _athlete_means(examples_df)),
    )
    gram_by_model = defaultdict(float)
    for encoded_versions, gram in grams.items():
        for model in decode_versions(encoded_versions):
            gram_by_model[model] += gram
    weights = (
        (
            model,
            fit_ridge(
                center_within_groups(gram_by_model[model], means_gram), RIDGE_PENALTY
            ),
        )
        for model, means_gram in summed_products(
            means_df, "model", list(_TERMS), "runs"
        ).items()
    )
    weights_df = broadcast(
        create_small_dataframe(runs_df.sparkSession, weights, _WEIGHTS_SCHEMA)
    )
    intercept = expr(f"label - {weighted_sum_sql(FEATURES)}")
    intercepts_df = means_df.join(weights_df, "model").withColumn("level", intercept)
    shared_df = intercepts_df.groupBy("model", "weights").agg(
        avg("level").alias("typical_level")
    )
    return union_by_name(
        intercepts_df.select("model", "athlete_id", "runs", "level"), shared_df
    )


def _athlete_means(examples_df: DataFrame) -> DataFrame:
    return (
        examples_df.groupBy("held_by", "athlete_id")
        .agg(count("*").alias("runs"), *(F.sum(name).alias(name) for name in _TERMS))
        .withColumn("model", explode_versions())
        .groupBy("model", "athlete_id")
        .agg(
            F.sum("runs").alias("runs"),
            *((F.sum(name) / F.sum("runs")).alias(name) for name in _TERMS),
        )
    )


def predict(
    runs_df: DataFrame, models_df: DataFrame, model_number: Column
) -> DataFrame:
    """Add ``predicted_kudos`` using the given model. Unseen athletes get the mean intercept."""
    athletes_df = models_df.filter("athlete_id IS NOT NULL").select(
        "model", "athlete_id", "runs", "level"
    )
    entries = collect_list(struct("model", struct("weights", "typical_level")))
    shared_df = models_df.filter("athlete_id IS NULL").agg(
        map_from_entries(entries).alias("by_model")
    )
    athlete_effect = (
        f"coalesce((level - shared.typical_level) * runs / (runs + {PRIOR_RUNS}D), 0)"
    )
    run_effect = weighted_sum_sql(FEATURES.values(), "shared.weights")
    log_kudos = f"least(coalesce(shared.typical_level + {athlete_effect} + {run_effect}, 0), {MAX_LABEL})"
    joined_df = lookup(
        runs_df.withColumn("model", model_number), athletes_df, ["model", "athlete_id"]
    )
    return (
        with_totals(joined_df, shared_df)
        .withColumn("shared", try_element_at("by_model", "model"))
        .selectExpr(
            *runs_df.columns,
            f"round(greatest(expm1({log_kudos}), 0), 3) AS predicted_kudos",
        )
    )


def prediction_errors(scored_df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the number of labelled, scored runs and their mean absolute error per group."""
    abs_error = F.abs(col("predicted_kudos") - col("kudos_count"))
    return scored_df.groupBy(*by).agg(
        count(abs_error).alias("scored_runs"),
        avg(abs_error).alias("mean_absolute_error"),
    )


def train_kudos_model(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train the kudos model on runs before ``test_from`` and return predictions for the rest.

    The model is saved and reloaded before scoring, and its test error is recorded with its version.
    If the training set is empty, it predicts 0.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    runs_df = unambiguous_runs(warehouse.activities()).filter(has_kudos())
    is_test = col("start_date") >= timestamp_ntz_literal(test_from)
    table = warehouse.table("kudos_model")
    version = lit(table.latest().number + 1)
    table.replace(
        train(runs_df.filter(~is_test).withColumn("held_by", version.cast("string")))
    )

    scored_df = predict(runs_df.filter(is_test), table.read(), version)
    scored_df = warehouse.store(
        "kudos_model_test", scored_df["id", "kudos_count", "predicted_kudos"]
    )
    warehouse.table("kudos_model_errors").append(
        prediction_errors(scored_df, version.alias("model"))
    )
    return scored_df
