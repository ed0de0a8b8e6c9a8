"""Tests for ML models: holdout accuracy against baselines, data leakage and edge-case inputs."""

import math
import random
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pacehouse.learning.forecast import forecast_weekly_volume
from pacehouse.learning.kudos_model import predict, train, train_kudos_model
from pacehouse.learning.linear import fit_ridge, summed_products
from pacehouse.learning.retraining import retrain_kudos_model_weekly
from pacehouse.learning.suspects import flag_suspect_activities
from pacehouse.learning.workout_tags import TAGS, infer_workout_type
from pacehouse.specifications import load_specification
from pacehouse.warehouse import Warehouse
from tests.support.awkward import edge_case_tables
from tests.support.compare import query, values
from tests.support.failures import crash_on_publish
from tests.support.rows import activity, make_dataframe, land, line, record

RUNS = f"({load_specification('unambiguous_runs')})"
RECORDS = f"({load_specification('good_records')})"


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def land_with_modified_future_rows(
    sample: str, source: str, cutoff: datetime, get_updates
) -> str:
    rows = pq.read_table(f"{sample}/activities.parquet").to_pylist()
    for row in rows:
        if row["start_date"] and row["start_date"] >= cutoff:
            row.update(get_updates(row))
    return land(source, activities=rows)


def error_relative_to_baseline(scored_df, median: float) -> float:
    labeled_pdf = scored_df.toArrow().to_pandas().dropna()
    mae = (labeled_pdf.predicted_kudos - labeled_pdf.kudos_count).abs().mean()
    return mae / (median - labeled_pdf.kudos_count).abs().mean()


def test_ridge_recovers_linear_coefficients_despite_constant_feature(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS part", "id * 1D AS a", "sin(id) AS b", "7D AS c"
    )
    df = df.selectExpr("*", "3 + 2 * a - b AS y")
    gram_matrices = summed_products(df, "part", ["a", "b", "c", "y"])
    assert fit_ridge(sum(gram_matrices.values()), 0) == pytest.approx(
        [3, 2, -1, 0], abs=1e-4
    )


def test_kudos_model_beats_median_baseline_without_label_leakage(
    spark, sample, root, source
):
    scored_df = train_kudos_model(spark, sample, root)
    warehouse = Warehouse(spark, sample, root)
    training_runs = f"{RUNS} WHERE start_date < '2022-10-01'"
    median = query(sample, f"SELECT median(kudos_count) FROM {training_runs}")
    assert error_relative_to_baseline(scored_df, median[0][0].as_py()) <= 0.85
    assert values(warehouse.table("kudos_model_errors").read(), "scored_runs") == [
        scored_df.count()
    ]

    def relabel(row: dict) -> dict:
        return {"kudos_count": row["kudos_count"] and 999, "comment_count": 99}

    modified = land_with_modified_future_rows(
        sample, source, datetime(2022, 10, 1), relabel
    )
    columns = ("id", "predicted_kudos")
    assert values(train_kudos_model(spark, modified), *columns) == values(
        scored_df, *columns
    )


def test_duplicate_rows_do_not_bias_model_weights(spark):
    def make_run(athlete: int, group_size: int, kudos: int) -> dict:
        return activity(
            "1", athlete_id=athlete, athlete_count=group_size, kudos_count=kudos
        )

    rows = [
        make_run(athlete, n, athlete * n - 1)
        for athlete in (2, 3, 4)
        for n in (1, 2, 4)
    ]
    rows += [make_run(9, 4, 0)] * 500
    model = train(make_dataframe(spark, rows).withColumn("held_by", lit("0")))
    scored_df = predict(
        make_dataframe(spark, [make_run(3, 1, 0), make_run(3, 8, 0)]), model, lit(0)
    )
    solo_kudos, group_kudos = values(scored_df, "predicted_kudos")
    assert (1 + group_kudos) / (1 + solo_kudos) == pytest.approx(8, rel=0.01)


def test_weekly_models_beat_median_baseline(spark, sample):
    median = query(
        sample, "SELECT median(kudos_count) FROM activities WHERE type = 'Run'"
    )
    scored_df = retrain_kudos_model_weekly(spark, sample)
    assert error_relative_to_baseline(scored_df, median[0][0].as_py()) <= 0.85


def test_each_week_is_scored_by_model_trained_on_prior_loads(spark, warehouse, source):
    def make_line(kudos: int, export_date: str) -> dict:
        return line(record("1", kudos_count=kudos), export_date)

    land(
        source, export_lines=[make_line(10, "2023-01-22"), make_line(20, "2023-01-29")]
    )
    with crash_on_publish("weekly_kudos_predictions", skip=1):
        retrain_kudos_model_weekly(spark, source, warehouse.root)
    land(source, export_lines=[make_line(50, "2023-02-05")])
    for _ in range(2):
        scored_df = retrain_kudos_model_weekly(spark, source, warehouse.root)
    assert values(scored_df, "model_version", "predicted_kudos") == [
        (0, 0),
        (1, 10),
        (2, 20),
    ]
    errors_df = warehouse.table("weekly_kudos_errors").read()
    assert values(errors_df, "model_version", "mean_absolute_error") == [
        (0, 10),
        (1, 10),
        (2, 30),
    ]
    models_df = (
        warehouse.table("weekly_kudos_models").read().where("weights IS NOT NULL")
    )
    assert values(models_df, "model") == [1, 2, 3]


def test_workout_classifier_meets_balanced_accuracy_without_label_leakage(
    spark, sample, source
):
    inferred_df = infer_workout_type(spark, sample)
    test_pdf = inferred_df.where("row_role = 'test'").toArrow().to_pandas()
    is_correct = test_pdf.predicted_type == test_pdf.workout_type
    assert is_correct.groupby(test_pdf.workout_type).mean().mean() >= 0.65

    def relabel(row: dict) -> dict:
        return {"workout_type": "1"} if row["workout_type"] in TAGS else {}

    modified = land_with_modified_future_rows(
        sample, source, datetime(2022, 10, 1), relabel
    )
    columns = ("id", "predicted_type")
    assert values(infer_workout_type(spark, modified), *columns) == values(
        inferred_df, *columns
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample, source):
    forecast_df = forecast_weekly_volume(spark, sample)
    log_counts = np.log1p(
        forecast_df.drop("athlete_id", "week_start").toArrow().to_pandas()
    )
    losses = (log_counts.sub(log_counts.actual_count, axis=0) ** 2).sum()
    assert losses.forecast_count <= 0.9 * losses.naive_count

    cutoff = datetime(2022, 12, 5)
    modified = land_with_modified_future_rows(
        sample, source, cutoff, lambda _: {"start_date": None}
    )
    columns = ("athlete_id", "week_start", "forecast_count")
    assert values(forecast_weekly_volume(spark, modified), *columns) == values(
        forecast_df, *columns
    )


def test_forecast_rejects_non_monday_start(spark, sample):
    with pytest.raises(ValueError, match="not a Monday"):
        forecast_weekly_volume(spark, sample, first_week=date(2022, 12, 6))


@pytest.mark.parametrize("rows", [edge_case_tables(), {}], ids=["awkward", "empty"])
def test_models_score_expected_rows_for_edge_case_and_empty_inputs(spark, source, rows):
    land(source, **rows)

    def query_rows(sql: str) -> list:
        return sorted(tuple(row.values()) for row in query(source, sql).to_pylist())

    def validate_and_get_keys(scored_df) -> list:
        rows = sorted(tuple(row) for row in scored_df.collect())
        assert all(row[-1] in TAGS or 0 <= row[-1] < math.inf for row in rows)
        return [row[:-1] for row in rows]

    is_holdout = "start_date >= '2022-10-01'"
    assert validate_and_get_keys(train_kudos_model(spark, source)) == query_rows(
        f"SELECT id, kudos_count FROM {RUNS} WHERE {is_holdout} AND kudos_count IS NOT NULL"
    )
    assert validate_and_get_keys(infer_workout_type(spark, source)) == query_rows(
        f"""SELECT id, if(workout_type IS NULL, 'untagged', 'test'), workout_type FROM {RUNS}
            WHERE workout_type IS NULL OR {is_holdout} AND workout_type IN {tuple(TAGS)}"""
    )
    assert validate_and_get_keys(
        retrain_kudos_model_weekly(spark, source)
    ) == query_rows(
        f"""SELECT line_id, export_date, (
                SELECT count(DISTINCT export_date) FROM export_lines
                WHERE export_date < own.export_date
            ), kudos_count FROM {RECORDS} AS own WHERE type = 'Run'"""
    )
    assert validate_and_get_keys(forecast_weekly_volume(spark, source)) == query_rows(
        """SELECT athlete_id, DATE '2022-12-05' + days AS monday,
                count(*) FILTER (week = monday), count(*) FILTER (week = '2022-11-28')
            FROM (SELECT athlete_id, date_trunc('week', start_date) AS week,
                unnest([0, 7, 14, 21]) AS days FROM activities)
            GROUP BY athlete_id, monday HAVING min(week) < '2022-12-05'"""
    )
    assert flag_suspect_activities(spark, source).where("suspicion IS NULL").isEmpty()


def test_flags_injected_anomalies_but_not_fast_athlete(spark, source):
    rng = random.Random(1)

    def make_activity(id: str, speed: float, **overrides) -> dict:
        speed = speed * rng.uniform(0.93, 1.07)
        seconds = rng.uniform(2000, 4000)
        metrics = {
            "average_speed": speed,
            "moving_time": seconds,
            "distance": speed * seconds,
        }
        return activity(id, kudos_count=rng.randint(3, 8), **metrics) | overrides

    normal = [make_activity(f"run {n}", 3, athlete_id=n % 10) for n in range(400)]
    normal += [
        make_activity(f"ride {n}", 8, athlete_id=n % 10, type="Ride")
        for n in range(100)
    ]
    normal += [make_activity(f"fast {n}", 3.8, athlete_id=77) for n in range(30)]
    staged = [
        make_activity("cycled", 8),
        make_activity("bought", 3, kudos_count=5000),
        make_activity("no clock", 3, moving_time=0.0),
        make_activity("typo", 3, type="run "),
        make_activity("fast again", 3.8, athlete_id=77),
    ]
    land(source, activities=normal, staged_activities=staged)
    flagged_df = flag_suspect_activities(spark, source)
    assert values(flagged_df, "id", "suspicion", "likely_type") == [
        ("bought", "inflated", None),
        ("cycled", "mislabelled", "Ride"),
        ("no clock", "mis_recorded", None),
        ("typo", "mislabelled", "Run"),
    ]


def test_rare_sport_has_baseline_and_can_be_suggested_as_likely_type(spark, source):
    def make_activity(id: str, sport: str, speed: float, index: int = 0) -> dict:
        speed = speed * (1 + index % 7 / 100)
        seconds = 3000.0 + index % 10 * 50
        metrics = {
            "average_speed": speed,
            "moving_time": seconds,
            "distance": speed * seconds,
        }
        return activity(id, type=sport, **metrics)

    normal = [make_activity(f"run {n}", "Run", 3, n) for n in range(12_000)]
    normal += [make_activity(f"sail {n}", "IceSail", 15, n) for n in range(9)]
    land(
        source,
        activities=[
            *normal,
            make_activity("absurd", "IceSail", 900),
            make_activity("sailed", "Run", 15),
        ],
    )
    flagged = values(
        flag_suspect_activities(spark, source), "id", "suspicion", "likely_type"
    )
    assert flagged == [
        ("absurd", "inflated", None),
        ("sailed", "mislabelled", "IceSail"),
    ]
