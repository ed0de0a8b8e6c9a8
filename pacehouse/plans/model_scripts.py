"""User-defined SQL models, built from production in stages and materialized as tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pacehouse.parallel import run_concurrently
from pacehouse.schema import BIGINT, TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.sources.scripts import SCRIPT_ERRORS, error_summary, run_sql_script
from pacehouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

BUILD_REPORT = make_schema(
    model_name=TEXT, status=TEXT, row_count=BIGINT, column_names=TEXT
)


class SqlModel(NamedTuple):
    """A SQL query over the base tables and models from earlier stages."""

    model_name: str
    stage: int
    script: str


def build_model(
    warehouse: Warehouse, name: str, script: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite a model's table with its script's result. On failure, existing rows are kept."""
    return (
        warehouse.model(name)
        .replace(run_sql_script(warehouse.spark, script, tables))
        .read()
    )


def build_models(
    warehouse: Warehouse, models: Sequence[SqlModel], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build models in stage order, concurrently within each stage, and return a build report.

    Only models built in this run are available to later stages, so a failure propagates only to
    dependent models and the failed model's stale rows are never read.
    """
    available_tables, report = dict(tables), []
    for stage in sorted({model.stage for model in models}):
        stage_models = [model for model in models if model.stage == stage]
        tasks = (
            partial(_try_to_build, warehouse, model, dict(available_tables))
            for model in stage_models
        )
        for model, result in zip(
            stage_models, run_concurrently(warehouse.spark, *tasks), strict=True
        ):
            if result is None:
                report.append((model.model_name, "failed", None, None))
            else:
                df, row_count = result
                available_tables[model.model_name] = df
                report.append(
                    (model.model_name, "built", row_count, ",".join(df.columns))
                )
    return create_small_dataframe(warehouse.spark, report, BUILD_REPORT)


def _try_to_build(
    warehouse: Warehouse, model: SqlModel, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, int] | None:
    try:
        df = build_model(warehouse, model.model_name, model.script, tables)
        return df, df.count()
    except SCRIPT_ERRORS as error:
        logger.warning("model %s failed: %s", model.model_name, error_summary(error))
        return None


def run_model_scripts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Build and store every configured SQL model, and report its status, row count and columns.

    Only the scripts, a small configuration table, are collected to the driver.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    models = [SqlModel(*row) for row in warehouse.input("model_scripts").collect()]
    return build_models(warehouse, models, {"activities": warehouse.production.read()})
