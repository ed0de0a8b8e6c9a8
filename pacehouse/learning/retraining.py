"""Retrain the kudos model after every load and score each week with the preceding model.

Each model is numbered after the production version it was trained on. An export date's runs are
scored by the model for the version just before that load, so no model scores its own training data.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from pacehouse.functions.measures import is_run
from pacehouse.learning.kudos_model import predict, prediction_errors
from pacehouse.learning.weekly_models import retrain
from pacehouse.plans.backlog import (
    list_export_dates,
    filter_lines_by_dates,
    load_backlog,
)
from pacehouse.plans.consumers import keep_consumers_current
from pacehouse.plans.staging import get_export_batch
from pacehouse.schema import BIGINT, DATE, DOUBLE, INT, make_schema
from pacehouse.sources.records import good_records, parse_records
from pacehouse.warehouse import Batch, VersionedTable, Warehouse

PREDICTIONS_SCHEMA = make_schema(
    line_id=BIGINT,
    export_date=DATE,
    model_version=INT,
    kudos_count=INT,
    predicted_kudos=DOUBLE,
)


def retrain_and_score(
    warehouse: Warehouse,
    all_dates: list[date],
    loaded: Sequence[date],
    records: DataFrame,
) -> None:
    """Retrain the models for the loaded export dates and append predictions for their runs."""
    production = warehouse.production
    base_versions = [production.before(get_export_batch(day)) for day in loaded]
    models_df = retrain(warehouse, [*base_versions, production.latest()])

    date_index = array_position(lit(list(loaded)), col("export_date")).cast("int") - 1
    prior_date_count = date_index + all_dates.index(loaded[0])
    runs_df = records.filter(is_run()).withColumn("model_version", prior_date_count)
    model_number = get(lit([version.number for version in base_versions]), date_index)
    _predictions_table(warehouse).append(
        predict(runs_df, models_df, model_number), _scoring_batch(loaded[-1])
    )


def _predictions_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("weekly_kudos_predictions").create(PREDICTIONS_SCHEMA)


def _scoring_batch(export_date: date) -> Batch:
    return Batch("export day", export_date.toordinal())


def retrain_kudos_model_weekly(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load pending exports, retrain after each load and score each date with the preceding model.

    Publishing triggers retraining. ``model_version`` is the number of earlier export dates. Every
    model is stored, along with its error on the week it scored. Dates that an interrupted job
    loaded but did not score are backfilled first.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    lines_df = warehouse.input("export_lines")
    predictions = _predictions_table(warehouse)
    export_dates = list_export_dates(lines_df)
    after_load = partial(retrain_and_score, warehouse, export_dates)

    loaded = [
        day
        for day in export_dates
        if warehouse.production.has_applied(get_export_batch(day))
    ]
    if unscored := [
        day for day in loaded if not predictions.has_applied(_scoring_batch(day))
    ]:
        after_load(
            unscored,
            good_records(parse_records(filter_lines_by_dates(lines_df, unscored))),
        )
    load_backlog(warehouse, lines_df, on_published=after_load)
    keep_consumers_current(warehouse)

    errors_df = prediction_errors(predictions.read(), "model_version", "export_date")
    warehouse.store("weekly_kudos_errors", errors_df)
    return predictions.read()
