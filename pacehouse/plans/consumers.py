"""Refresh downstream consumers after a load: the dashboard tables and the kudos model.

Each is published under the production version it was built from. Rerunning a failed refresh does
only the remaining work.
"""

from functools import partial

from pyspark.sql import DataFrame

from pacehouse.learning.weekly_models import MODEL_TABLE, retrain_on_latest
from pacehouse.operators.joins import union_with_source
from pacehouse.parallel import run_concurrently
from pacehouse.plans.summaries import rebuild_monthly_summary
from pacehouse.reports.dashboard import (
    COUNTRY_TABLE,
    DASHBOARD_TABLES,
    FILTERS,
    TOTALS_TABLE,
    refresh_dashboard,
)
from pacehouse.reports.maps import MAP_TABLE
from pacehouse.warehouse import Warehouse

VIEW_COLUMNS = [
    "view_name",
    "activity_month",
    "country",
    "cells_per_degree",
    "cell_y",
    "cell_x",
    *FILTERS.values(),
    "activity_year",
    "type",
    "activity_count",
    "athletes",
    "avg_kudos",
]


def has_consumers(warehouse: Warehouse) -> bool:
    """Return whether any dashboard table or weekly model exists that a load would make stale."""
    return any(
        warehouse.table(name).exists() for name in (*DASHBOARD_TABLES, MODEL_TABLE)
    )


def refresh_consumers(warehouse: Warehouse, with_model: bool = True) -> None:
    """Refresh the monthly summary, the other dashboard tables and, optionally, the model."""
    steps = [rebuild_monthly_summary, refresh_dashboard] + [
        retrain_on_latest
    ] * with_model
    run_concurrently(warehouse.spark, *(partial(step, warehouse) for step in steps))


def keep_consumers_current(warehouse: Warehouse) -> None:
    """Refresh the dashboard and the model after production changes, each only if it exists."""
    if any(warehouse.table(name).exists() for name in DASHBOARD_TABLES):
        refresh_consumers(warehouse, with_model=False)
    if warehouse.table(MODEL_TABLE).exists():
        retrain_on_latest(warehouse)


def read_dashboard_views(warehouse: Warehouse) -> DataFrame:
    """Union the stored country, map and totals tables, keeping their shared measures."""
    totals = warehouse.table(TOTALS_TABLE).read()
    views = {
        "country": warehouse.table(COUNTRY_TABLE).read(),
        "map": warehouse.table(MAP_TABLE).read(),
        "totals": totals.withColumnRenamed("location_country", "country"),
    }
    return union_with_source("view_name", views).select(*VIEW_COLUMNS)
