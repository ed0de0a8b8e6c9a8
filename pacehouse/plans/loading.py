"""Production load strategies: upsert by id, per-athlete quality gate, merge and append.

Ids are matched by exact string comparison across all athletes, and null ids never match. Every job
finishes by refreshing any stored dashboard and kudos model so that they do not become stale.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit, when

from pacehouse.functions.dates import month_start
from pacehouse.functions.measures import has_id, sum_or_zero
from pacehouse.operators.joins import semi_join, anti_join, union_with_source
from pacehouse.operators.reuse import materialized
from pacehouse.operators.upsert import (
    get_latest_per_key,
    get_replaced_rows,
    get_new_rows,
)
from pacehouse.parallel import run_concurrently
from pacehouse.plans.backfill import prepare_staged_rows
from pacehouse.plans.consumers import (
    has_consumers,
    keep_consumers_current,
    refresh_consumers,
    read_dashboard_views,
)
from pacehouse.plans.staging import quarantine_by_date
from pacehouse.quality.verdicts import HALT, record_checks
from pacehouse.schema import RECORD_ORDER
from pacehouse.sources.records import good_records, parse_records, get_rejected_records
from pacehouse.warehouse import Batch, Warehouse

LOADED, HELD = "loaded", "held"


def load_staging(warehouse: Warehouse) -> None:
    """Load the staged batch into production, then drop staging. Safe to retry."""
    if warehouse.staging.latest().folders:
        warehouse.production.load(
            prepare_staged_rows(warehouse), warehouse.staged_batch()
        )
        warehouse.staging.drop()


def check_staged_duplicates(staged: DataFrame) -> DataFrame:
    """Return each athlete's staged row count, duplicate id count and status (loaded or held)."""
    return (
        staged.groupBy("athlete_id", "id")
        .count()
        .groupBy("athlete_id")
        .agg(
            F.sum("count").alias("staged_rows"),
            count_if(col("count") > 1).alias("duplicate_ids"),
        )
        .withColumn("status", when(col("duplicate_ids") == 0, LOADED).otherwise(HELD))
    )


def _as_checks(check_results: DataFrame) -> DataFrame:
    return check_results.select(
        lit("duplicate_ids").alias("check_name"),
        format_string("the batch of athlete %d", "athlete_id").alias("subject"),
        col("duplicate_ids").cast("double").alias("result"),
        lit("equals").alias("comp_operator"),
        lit(0.0).alias("threshold"),
        lit(HALT).alias("severity"),
    )


def monthly_load_report(
    rows_before: DataFrame, staged: DataFrame, rows_after: DataFrame
) -> DataFrame:
    """Summarize a load's changes by month, counting ``rows_after`` from the stored table."""
    sources = {
        "rows_before": rows_before,
        "rows_deleted": get_replaced_rows(rows_before, staged),
        "rows_inserted": staged,
        "rows_after": rows_after,
    }
    source = col("side")
    outcome = (
        when(col("rows_before") == 0, "created")
        .when(col("rows_after") == 0, "dropped")
        .when(col("rows_deleted") + col("rows_inserted") == 0, "untouched")
        .otherwise("rewritten")
    )
    return (
        union_with_source("side", sources)
        .groupBy(month_start("start_date").alias("activity_month"))
        .agg(
            *(count_if(source == name).alias(name) for name in sources),
            sum_or_zero(when(source == "rows_after", col("kudos_count"))).alias(
                "kudos_after"
            ),
        )
        .withColumn("outcome", outcome)
    )


def upsert_staging_to_production(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the staged batch into production and return the stored production table.

    Deletes production rows with a staged id and inserts all staged rows, including duplicates.
    Both changes are committed atomically before staging is dropped.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    run_concurrently(spark, warehouse.production.copy_in, warehouse.staging.copy_in)
    load_staging(warehouse)
    keep_consumers_current(warehouse)
    return warehouse.activities()


def refresh_after_weekly_load(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load the staged batch, refresh the dashboard and the kudos model, and return the views.

    If no dashboard exists, one is first built from current production to serve readers during the
    load. The job is safe to rerun after a failure: a published batch is never loaded twice. Returns
    one row per non-empty group of each stored view, with nulls in the other views' columns.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    lease = warehouse.lease()
    with lease:
        if not has_consumers(warehouse):
            refresh_consumers(warehouse, with_model=False)
        load_staging(warehouse)
        lease.renew()
        refresh_consumers(warehouse)
    return read_dashboard_views(warehouse)


def upsert_by_month_partition(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Partition production by month, upsert the staged batch and report the changes per month.

    Existing files are not rewritten in partitions with no deleted rows.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.production
    staged = warehouse.staged()
    batch = warehouse.staged_batch()
    rows_before = production.rows_of(production.before(batch))
    production.keep_by_month()
    production.load(prepare_staged_rows(warehouse), batch)
    keep_consumers_current(warehouse)
    return monthly_load_report(rows_before, staged, production.read())


def gated_load_with_halt(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load the staged batch, holding back all rows of athletes with duplicate staged ids.

    Returns each staged athlete's check result and production row counts before and after the load.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.production
    staged = warehouse.staged()
    batch = warehouse.staged_batch()
    check_results = materialized(check_staged_duplicates(staged))
    held_athletes = check_results.filter(col("status") == HELD)
    held_rows = semi_join(staged, held_athletes, ["athlete_id"])
    run_concurrently(
        spark,
        partial(
            record_checks,
            warehouse,
            _as_checks(check_results),
            Batch(f"gates-{batch.name}"),
        ),
        partial(warehouse.table("held_batches").replace_batch, held_rows, batch),
    )
    production.load(
        anti_join(prepare_staged_rows(warehouse), held_athletes, ["athlete_id"]), batch
    )
    keep_consumers_current(warehouse)

    rows_before = production.rows_of(production.before(batch))
    sources = {"rows_before": rows_before, "rows_after": production.read()}
    count_exprs = (count_if(col("side") == name).alias(name) for name in sources)
    row_counts = (
        union_with_source("side", sources).groupBy("athlete_id").agg(*count_exprs)
    )
    return check_results.join(row_counts, "athlete_id", "left").fillna(0)


def upsert_latest_version(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Merge all pending exports in a single load and return the stored production table.

    For each id, keeps the last valid record from its latest export date. Invalid records and
    records without an id are quarantined.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    parsed = materialized(parse_records(warehouse.input("export_lines")))
    valid_records = good_records(parsed)
    latest_records = get_latest_per_key(
        valid_records.filter(has_id()), ["id"], RECORD_ORDER
    )
    run_concurrently(
        spark,
        partial(warehouse.production.load, latest_records),
        partial(quarantine_by_date, warehouse, "records", get_rejected_records(parsed)),
        partial(
            quarantine_by_date,
            warehouse,
            "records_without_id",
            valid_records.filter(~has_id()),
        ),
    )
    keep_consumers_current(warehouse)
    return warehouse.activities()


def append_new_activities(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Append distinct staged rows whose id is not in production and return the rows written.

    Existing rows are never rewritten, and a rerun appends nothing. Rows without an id are
    quarantined.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.production.copy_in()
    staged = prepare_staged_rows(warehouse)
    base_version = production.latest()
    new_rows = get_new_rows(
        staged.filter(has_id()), production.rows_of(base_version)
    ).distinct()
    quarantine = warehouse.quarantine("staged_without_id")
    rows_without_id = warehouse.staged().filter(~has_id())
    new_folders, _ = run_concurrently(
        spark,
        partial(production.write_in_layout, base_version, new_rows),
        partial(quarantine.replace_batch, rows_without_id, warehouse.staged_batch()),
    )
    production.publish(
        base_version.followed_by("append", folders=base_version.folders + new_folders)
    )
    keep_consumers_current(warehouse)
    return production.scan(new_folders, base_version.schema)
