"""Summary tables derived from production: full rebuilds and incremental per-batch refreshes.

Each summary version is tagged with the last production change it reflects, so a job can tell
whether the stored summary can be refreshed incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from pacehouse.functions.measures import (
    KUDOS_PARTIAL_COLUMNS,
    mean_kudos_from_partials,
    sum_or_zero,
    merge_kudos_partials,
)
from pacehouse.operators.joins import lookup, union_by_name
from pacehouse.operators.reuse import materialized
from pacehouse.operators.upsert import get_replaced_rows, get_retained_rows
from pacehouse.quality.history import weekly_rollup
from pacehouse.reports.running import (
    ATHLETE_MONTH_KEY,
    athlete_monthly_totals,
    dated_runs_by_month,
    monthly_summary,
)
from pacehouse.warehouse import Batch, Version, VersionedTable, Warehouse

YEAR_COLUMN = "year"


def rebuild_monthly_summary(warehouse: Warehouse) -> None:
    """Rebuild the monthly summary unless it already reflects the latest production version."""
    source_version = warehouse.production.latest()
    source_batch = Batch("production", source_version.number)
    if not warehouse.monthly_summary.has_applied(source_batch):
        summary = monthly_summary(warehouse.production.rows_of(source_version))
        warehouse.monthly_summary.replace(summary, source_batch)


def compute_month_changes(
    summary: DataFrame, production: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the post-load values of the ``summary`` rows affected by loading ``staged``.

    ``change_kind`` is insert, update or delete. Affected months are recomputed from their rows
    because subtracting doubles would introduce floating-point drift relative to a full rebuild.
    """
    old_runs = dated_runs_by_month(production)
    new_runs = dated_runs_by_month(staged)
    changed_runs = union_by_name(get_replaced_rows(old_runs, staged), new_runs)
    affected_keys = materialized(changed_runs.select(*ATHLETE_MONTH_KEY).distinct())
    retained_runs = get_retained_rows(
        lookup(old_runs, affected_keys, ATHLETE_MONTH_KEY, "left_semi"), staged
    )
    new_totals = athlete_monthly_totals(union_by_name(retained_runs, new_runs))

    existing_keys = summary.select(*ATHLETE_MONTH_KEY, lit(True).alias("existed"))
    change_kind = when(isnull("run_count"), "delete").when(col("existed"), "update")
    return (
        affected_keys.join(new_totals, ATHLETE_MONTH_KEY, "left")
        .join(existing_keys, ATHLETE_MONTH_KEY, "left")
        .select(
            *new_totals.columns, change_kind.otherwise("insert").alias("change_kind")
        )
        .fillna({"run_count": 0})
    )


def apply_month_changes(
    table: VersionedTable, changes: DataFrame, batch: Batch
) -> None:
    """Rewrite the affected year partitions of an athlete summary table, once per batch."""
    years = {
        year for (year,) in _with_year(changes).select(YEAR_COLUMN).distinct().collect()
    }
    unchanged_rows = lookup(
        table.read_partitions(years), changes, ATHLETE_MONTH_KEY, "left_anti"
    )
    merged_rows = union_by_name(
        unchanged_rows, changes.filter("run_count > 0").drop("change_kind")
    )
    table.replace_partitions(_with_year(merged_rows), YEAR_COLUMN, batch, drop=years)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(YEAR_COLUMN, F.year("activity_month").cast("string"))


def apply_rollup_changes(
    rollup: DataFrame, deleted: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Apply deleted and inserted rows to a weekly rollup, adding each week's ``count_change``."""
    retractions = weekly_rollup(deleted).withColumns(
        {column: -col(column) for column in KUDOS_PARTIAL_COLUMNS}
    )
    deltas = union_by_name(weekly_rollup(inserted), retractions)
    return (
        union_by_name(rollup, deltas.withColumn("change", col("activity_count")))
        .groupBy("week_start")
        .agg(*merge_kudos_partials(), sum_or_zero("change").alias("count_change"))
        .filter("activity_count > 0")
        .withColumn("avg_kudos", mean_kudos_from_partials())
        .select("week_start", *KUDOS_PARTIAL_COLUMNS, "avg_kudos", "count_change")
    )


def _is_stale(table: VersionedTable, source_version: Version, batch: Batch) -> bool:
    """Return whether the summary reflects neither ``source_version`` nor the batch after it."""
    latest = table.latest()
    return not (
        latest.has_applied(batch)
        or (latest.batch and latest.change == source_version.change)
    )


def _rebuild(
    table: VersionedTable,
    summary: DataFrame,
    source_version: Version,
    partition_by: str | None = None,
) -> None:
    batch = None if table.has_applied(source_version.change) else source_version.change
    table.replace(summary, batch, partition_by)


def build_monthly_summary(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the dashboard's monthly running summary and return the stored table.

    The summary contains the monthly statistics plus the mean and standard deviation of kudos.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    rebuild_monthly_summary(warehouse)
    return warehouse.monthly_summary.read()


def athlete_monthly_summary(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild each athlete's unrounded monthly run totals and return the stored table."""
    warehouse = Warehouse(spark, sf_dir, root)
    table = warehouse.table("athlete_monthly_summary")
    source_version = warehouse.production.latest()
    _rebuild(
        table,
        _with_year(
            athlete_monthly_totals(warehouse.production.rows_of(source_version))
        ),
        source_version,
        YEAR_COLUMN,
    )
    return table.read()


def refresh_monthly_summary(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh only the athlete-months affected by the staged batch and return the changes.

    The stored summary matches a full rebuild after the load; months with no runs left are deleted.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    table = warehouse.table("athlete_monthly_summary")
    batch = warehouse.staged_batch()
    source_version = warehouse.production.before(batch)
    production = warehouse.production.rows_of(source_version)
    if _is_stale(table, source_version, batch):
        _rebuild(
            table,
            _with_year(athlete_monthly_totals(production)),
            source_version,
            YEAR_COLUMN,
        )

    summary = table.rows_of(table.before(batch))
    changes = materialized(
        compute_month_changes(summary, production, warehouse.staged())
    )
    apply_month_changes(table, changes, batch)
    return changes.select(
        *ATHLETE_MONTH_KEY, "change_kind", "run_count", "miles", "hours", "avg_kudos"
    )


def refresh_weekly_rollup(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Idempotently apply the staged batch to the weekly counts and kudos used by drift checks.

    Returns the stored rollup. Its sums are integers, so deleted rows can be subtracted exactly.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    table = warehouse.table("weekly_rollup")
    batch = warehouse.staged_batch()
    source_version = warehouse.production.before(batch)
    production = warehouse.production.rows_of(source_version)
    staged = warehouse.staged()
    if _is_stale(table, source_version, batch):
        _rebuild(table, weekly_rollup(production), source_version)

    rollup = apply_rollup_changes(
        table.read(), get_replaced_rows(production, staged), staged
    )
    return table.replace(rollup, batch).read()
