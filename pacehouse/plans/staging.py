"""Staging of one batch at a time in the production schema, ready for validation and loading."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from pacehouse.operators.joins import union_by_name
from pacehouse.operators.reuse import cached
from pacehouse.parallel import run_concurrently
from pacehouse.plans.extraction import EXTRACTION_PREFIX, extract_new_activities
from pacehouse.schema import ACTIVITY_SCHEMA, ACTIVITY_COLUMNS, DATE, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.sources.records import good_records, parse_records, get_rejected_records
from pacehouse.warehouse import Batch, Warehouse
from pacehouse.warehouse.exports import ExportPart
from pacehouse.warehouse.table import BATCH, rebalance_for_write

DEFAULT_RUN_DATE = date(2023, 2, 5)
DATED_ACTIVITY_SCHEMA = StructType([*make_schema(export_date=DATE), *ACTIVITY_SCHEMA])


def get_export_batch(export_date: date) -> Batch:
    """Return the batch for an export date."""
    return Batch(export_date.isoformat())


def quarantine_by_date(
    warehouse: Warehouse, name: str, records: DataFrame
) -> DataFrame:
    """Quarantine records, overwriting their export date partitions, and return the full table."""
    records_with_batch = records.withColumn(BATCH, col("export_date").cast("string"))
    return (
        warehouse.quarantine(name)
        .replace_partitions(rebalance_for_write(records_with_batch, BATCH), BATCH)
        .read()
    )


def stage(warehouse: Warehouse, rows: DataFrame, batch: Batch, *extra: str) -> None:
    """Overwrite staging with ``rows`` in the production schema, preceded by any ``extra`` columns.

    Restaging a batch with identical rows keeps its attempt number; different rows increment it.
    This lets the load distinguish an idempotent retry from a correction.
    """
    staging = warehouse.staging
    base_version = warehouse.staging.latest()
    schema = StructType(
        [*rows.select(*extra).schema, *warehouse.production.latest().schema]
    )
    folders = staging.write(rows.to(schema))
    attempt = staging.again(batch)
    if attempt.number:
        previous_version = staging.version(
            staging.before(Batch(batch.name, attempt.number - 1)).number + 1
        )
        if _fingerprint(staging.rows_of(previous_version)) == _fingerprint(
            staging.scan(folders, schema)
        ):
            attempt = previous_version.change
    staging.publish(
        base_version.shaped_like(schema).followed_by(
            "replace", attempt, folders=folders
        )
    )


def _fingerprint(activities: DataFrame) -> tuple:
    row_hash = xxhash64(to_json(struct(*ACTIVITY_COLUMNS))).cast("decimal(38,0)")
    return activities.agg(count("*"), F.sum(row_hash)).first()


def list_pending_parts(warehouse: Warehouse) -> list[ExportPart]:
    """List extracted parts not yet loaded into production, individually or in their full batch."""
    is_loaded = warehouse.production.latest().has_applied
    parts = warehouse.exports.parts(EXTRACTION_PREFIX)
    return [
        part for part in parts if not (is_loaded(part.batch) or is_loaded(part.writer))
    ]


def stage_extraction(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Stage the lake's extraction export for ``run_date`` and return the stored staging table.

    Extractions for the same date are staged one at a time because later ones replace rows from
    earlier ones. Stages the first pending extraction, or the last one if all are already loaded.
    """
    parts = [
        part
        for part in warehouse.exports.parts(EXTRACTION_PREFIX)
        if part.day == run_date
    ]
    if not parts:
        raise LookupError(f"no extraction has written an export of {run_date}")
    part = next(
        (part for part in list_pending_parts(warehouse) if part in parts), parts[-1]
    )
    batch = part.writer if warehouse.production.has_applied(part.writer) else part.batch
    stage(warehouse, warehouse.exports.read_parts([part]), batch)
    return warehouse.staging.read()


def stage_extracted_export(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run extraction, stage each export date in a separate task and return all rows staged.

    Tasks share data only through the lake. Each date overwrites staging. Dates are processed newest
    first, leaving the oldest in staging because it is the next to be validated and loaded. Dates
    that are already loaded are skipped.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    extract_new_activities(spark, sf_dir, warehouse.root)
    pending_dates = {part.day for part in list_pending_parts(warehouse)}
    staged_exports = (
        stage_extraction(warehouse, run_date).select(
            lit(run_date).alias("export_date"), *ACTIVITY_COLUMNS
        )
        for run_date in sorted(pending_dates, reverse=True)
    )
    return union_by_name(
        create_small_dataframe(spark, [], DATED_ACTIVITY_SCHEMA), *staged_exports
    )


def load_export_to_staging(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    extracted: bool = False,
) -> DataFrame:
    """Load the export for ``run_date`` into staging and return the stored staging table.

    Invalid records are quarantined with their raw text. A rerun overwrites both outputs. If
    ``extracted`` is true, reads the export written by `extract_new_activities` instead of the one
    in the source folder; extracted records have no ``line_id``.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    batch = get_export_batch(run_date)
    if extracted:
        return stage_extraction(warehouse, run_date)
    lines = warehouse.input("export_lines").filter(col("export_date") == run_date)
    with cached(parse_records(lines)) as parsed:
        run_concurrently(
            spark,
            partial(stage, warehouse, good_records(parsed), batch, "line_id"),
            partial(
                warehouse.quarantine("records").replace_batch,
                get_rejected_records(parsed),
                batch,
            ),
        )
    return warehouse.staging.read()


def export_reject_report(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine all invalid export records and report the rejection reason for each.

    The reason is blank, quoting, field_count or bad_value. For bad_value, the first invalid field
    is also reported.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    rejected_records = get_rejected_records(
        parse_records(warehouse.input("export_lines"))
    )
    return quarantine_by_date(warehouse, "records", rejected_records).drop("line")
