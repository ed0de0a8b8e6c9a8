"""Materialized tables for the dashboard's charts and filters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    lower,
    nullif,
    trim,
    try_divide,
    year,
)

from pacehouse.functions.dates import month_start
from pacehouse.functions.measures import (
    is_dated,
    kudos_partial_aggs,
    mean_kudos_from_partials,
    sum_or_zero,
    merge_kudos_partials,
    total_hours,
    total_miles,
)
from pacehouse.operators.joins import lookup
from pacehouse.operators.reuse import materialized
from pacehouse.operators.sampling import stratified_sample
from pacehouse.parallel import run_concurrently
from pacehouse.reports.maps import LEVEL_COLUMN, MAP_TABLE, tiles_by_level
from pacehouse.schema import ACTIVITY_COLUMNS
from pacehouse.warehouse import Batch, Warehouse

COUNTRY_TABLE = "dashboard_country_months"
TOTALS_TABLE = "dashboard_totals"
SAMPLE_TABLE = "dashboard_sample"

SAMPLE_ROWS_PER_STRATUM = 200

# Filter column -> grouping flag that marks rows aggregated over that column.
FILTERS = {
    "activity_year": "all_years",
    "type": "all_types",
    "location_country": "all_countries",
}


def country_months(activities: DataFrame) -> DataFrame:
    """Aggregate kudos by month and country, trimming and lowercasing country names.

    Country is free text with unbounded cardinality, so monthly totals use a join, not a window.
    They are summed from the country aggregates, which are materialized to scan activities once.
    """
    dated = activities.filter(is_dated()).withColumn(
        "activity_month", month_start("start_date")
    )
    country = nullif(lower(trim("location_country")), lit(""))
    country_totals = materialized(
        dated.withColumn("country", country)
        .groupBy("country", "activity_month")
        .agg(
            count("*").alias("activity_count"),
            count_distinct("athlete_id").alias("athletes"),
            sum_or_zero("kudos_count").alias("total_kudos"),
            avg("kudos_count").alias("avg_kudos"),
        )
    )
    monthly_totals = country_totals.groupBy("activity_month").agg(
        F.sum("total_kudos").alias("month_kudos")
    )
    return lookup(country_totals, monthly_totals, ["activity_month"]).select(
        *country_totals.columns,
        try_divide("total_kudos", "month_kudos").alias("kudos_share"),
    )


def filter_totals(activities: DataFrame) -> DataFrame:
    """Compute totals for all eight grouping sets of the filter columns.

    The cube expands its input eightfold, so activities are pre-aggregated per athlete.
    """
    per_athlete = (
        activities.withColumn("activity_year", year("start_date"))
        .groupBy(*FILTERS, "athlete_id")
        .agg(
            *kudos_partial_aggs(),
            *(F.sum(name).alias(name) for name in ("distance", "moving_time")),
        )
    )
    return (
        per_athlete.cube(*FILTERS)
        .agg(
            *((grouping(name) == 1).alias(flag) for name, flag in FILTERS.items()),
            *merge_kudos_partials(),
            count_distinct("athlete_id").alias("athletes"),
            total_miles().alias("miles"),
            total_hours().alias("hours"),
        )
        .select(
            *FILTERS.values(),
            *FILTERS,
            "activity_count",
            "athletes",
            "miles",
            "hours",
            mean_kudos_from_partials().alias("avg_kudos"),
        )
    )


def sample_by_year_and_sport(activities: DataFrame) -> DataFrame:
    """Draw a weighted sample stratified by year and sport, with equal allocation per stratum."""
    strata = [year("start_date"), col("type")]
    distribution_keys = ["id", "start_date"]
    return stratified_sample(
        activities, strata, SAMPLE_ROWS_PER_STRATUM, dealt_by=distribution_keys
    )


# Table name -> (function that builds it from activities, partition column).
DASHBOARD_TABLES = {
    COUNTRY_TABLE: (country_months, None),
    MAP_TABLE: (tiles_by_level, LEVEL_COLUMN),
    TOTALS_TABLE: (filter_totals, None),
    SAMPLE_TABLE: (sample_by_year_and_sport, None),
}


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Rebuild stale dashboard tables from a single snapshot of the latest production version.

    A full refresh is needed because distinct athlete counts cannot be updated incrementally.
    """
    version = warehouse.production.latest()
    source_batch = Batch("production", version.number)
    activities = warehouse.production.rows_of(version).select(*ACTIVITY_COLUMNS)

    def rebuild_if_stale(name: str) -> None:
        build, partition_by = DASHBOARD_TABLES[name]
        if not (table := warehouse.table(name)).has_applied(source_batch):
            table.replace(build(activities), source_batch, partition_by)

    run_concurrently(
        warehouse.spark, *(partial(rebuild_if_stale, name) for name in DASHBOARD_TABLES)
    )


def kudos_by_country_and_month(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and return the table of kudos by country and month.

    ``kudos_share`` is the country's fraction of that month's total kudos.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return warehouse.store(COUNTRY_TABLE, country_months(warehouse.activities()))


def dashboard_totals(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and return the totals table for the year, sport and country filters.

    The ``all_`` flags distinguish subtotal rows from null values in the source data.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return warehouse.store(TOTALS_TABLE, filter_totals(warehouse.activities()))


def dashboard_sample(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write a small weighted sample that covers every sport in every year.

    The sample is deterministic for a given input, and its weights sum to the source row count.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return warehouse.store(
        SAMPLE_TABLE, sample_by_year_and_sport(warehouse.activities())
    )
