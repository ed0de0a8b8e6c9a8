"""Incremental extraction of landed API pages into date-partitioned exports.

A run is a sequence of requests for one athlete, with one activity per page, newest first. Runs are
always landed in full. The source folder retains all runs; unextracted runs form the next batch.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    next_day,
    to_date,
    when,
    xxhash64,
)

from pacehouse.functions.measures import has_id, is_dated
from pacehouse.operators.joins import lookup, semi_join, anti_join
from pacehouse.operators.reuse import materialized
from pacehouse.operators.upsert import get_latest_per_key
from pacehouse.parallel import run_concurrently
from pacehouse.plans.watermarks import (
    derive_watermarks_from_production,
    log_runs,
    get_watermarks_before,
    with_watermark,
)
from pacehouse.schema import ACTIVITY_COLUMNS
from pacehouse.sources.documents import DOCUMENT, flatten_pages, filter_document_pages
from pacehouse.warehouse import Batch, Warehouse
from pacehouse.warehouse.table import rebalance_for_write

RUN_KEY = ["athlete_id", "run_at"]
EXTRACTED_COLUMNS = ["request_id", *ACTIVITY_COLUMNS]
DEFAULT_LOOKBACK_DAYS = 7
# Batch name prefix that distinguishes extraction exports from other exports in the lake.
EXTRACTION_PREFIX = "run-"


class LandedBatch(NamedTuple):
    """A batch and its flattened pages, materialized to avoid reparsing in later steps."""

    batch: Batch
    flattened: DataFrame


def batch_of(pages: DataFrame) -> Batch:
    """Return the batch for ``pages``, named by the latest run date and a hash of the run keys."""
    runs = pages.select(*RUN_KEY).distinct()
    run_date, digest = runs.agg(
        to_date(F.max("run_at")), F.hex(bit_xor(xxhash64(*RUN_KEY)))
    ).first()
    return Batch(f"{EXTRACTION_PREFIX}{run_date}-{digest}")


def list_extracted_batches(warehouse: Warehouse) -> list[Batch]:
    """List fully exported batches in extraction order."""
    recorded_batches = warehouse.extracted_runs.latest().partitions()
    return [
        Batch(name)
        for name in warehouse.exports.latest().applied
        if name in recorded_batches
    ]


def get_unextracted_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Return the pages of runs that have not been extracted yet.

    Pending runs are identified from the two run key columns alone. Their earliest start time is
    then pushed down to the scan to skip response bodies landed in earlier weeks.
    """
    if not (batch_names := {batch.name for batch in list_extracted_batches(warehouse)}):
        return pages
    extracted_runs = warehouse.extracted_runs.read_partitions(batch_names)
    return _filter_pages_by_runs(
        pages,
        materialized(
            anti_join(pages.select(*RUN_KEY).distinct(), extracted_runs, RUN_KEY)
        ),
    )


def get_extracted_pages(
    warehouse: Warehouse, pages: DataFrame, batch: Batch
) -> DataFrame:
    """Return the pages of the runs extracted in ``batch``."""
    return _filter_pages_by_runs(
        pages, warehouse.extracted_runs.read_partitions({batch.name})
    )


def _filter_pages_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    min_run_at = runs.agg(F.min("run_at").cast("string")).first()[0]
    recent_pages = pages.filter(col("run_at") >= lit(min_run_at).cast("timestamp_ntz"))
    return semi_join(recent_pages, runs, RUN_KEY)


def flatten_batch(pages: DataFrame) -> LandedBatch:
    """Flatten the pages, keeping the large raw body only for rows that may be quarantined."""
    has_required_fields = has_id() & is_dated()
    flattened = flatten_pages(pages).withColumn(
        "body", when(~has_required_fields, col("body"))
    )
    tasks = partial(batch_of, pages), partial(materialized, flattened)
    return LandedBatch(*run_concurrently(pages.sparkSession, *tasks))


def get_rejected_pages(flattened: DataFrame, *required: str) -> DataFrame:
    """Return pages missing a document or a ``required`` field, with the reason and raw body."""
    reason = when(col("page_kind") != DOCUMENT, col("page_kind"))
    for column in required:
        reason = reason.when(isnull(column), f"no_{column}")
    return (
        flattened.withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select("request_id", *RUN_KEY, "page", "fetched_at", "reason", "body")
    )


def quarantine_pages(warehouse: Warehouse, landed: LandedBatch, *required: str) -> None:
    """Quarantine a batch's rejected pages, overwriting those from any previous attempt."""
    rejected_pages = get_rejected_pages(landed.flattened, *required)
    warehouse.quarantine("pages").replace_batch(rejected_pages, landed.batch)


def find_runs_with_new_data(documents: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the runs that contain new data, each with the ``last_page`` to extract.

    Extraction stops at the first page dated at or before the watermark; undated documents never
    stop it. That page is computed with ``min``, which aggregates map-side and avoids a sort.
    """
    stop_page = F.min(when(col("start_date") <= col("watermark"), col("page")))
    last_page = coalesce(stop_page.cast("bigint") - 1, F.max("page"))
    return materialized(
        with_watermark(documents, watermarks)
        .groupBy(*RUN_KEY)
        .agg(F.min("page").alias("first_page"), last_page.alias("last_page"))
        .filter("first_page <= last_page")
    )


def with_extracted_flag(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Add an ``extracted`` flag marking the documents selected by `find_runs_with_new_data`."""
    is_extracted = coalesce(col("page") <= col("last_page"), lit(False))
    return lookup(documents, runs, RUN_KEY).withColumn("extracted", is_extracted)


def get_new_runs(warehouse: Warehouse, landed: LandedBatch) -> DataFrame:
    """Return the batch's runs that contain new data, using the watermarks from before the batch."""
    watermarks = get_watermarks_before(warehouse.watermark_log, landed.batch)
    return find_runs_with_new_data(filter_document_pages(landed.flattened), watermarks)


def get_new_documents(landed: LandedBatch, runs: DataFrame) -> DataFrame:
    """Return the documents to extract for ``runs``."""
    return with_extracted_flag(filter_document_pages(landed.flattened), runs).filter(
        "extracted"
    )


def export_runs(warehouse: Warehouse, landed: LandedBatch, runs: DataFrame) -> None:
    """Record all runs and quarantine rejected pages, then export new documents by run date."""
    all_runs = lookup(landed.flattened.select(*RUN_KEY).distinct(), runs, RUN_KEY)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.extracted_runs.replace_batch, all_runs, landed.batch),
        partial(quarantine_pages, warehouse, landed),
    )
    warehouse.exports.export(
        get_new_documents(landed, runs), to_date("run_at"), landed.batch
    )


def advance_watermarks(warehouse: Warehouse, batch: Batch) -> None:
    """Log the runs with new data for a fully exported batch, using only persisted state."""
    runs = warehouse.extracted_runs.read_partitions({batch.name})
    log_runs(warehouse.watermark_log, runs.filter(isnotnull("last_page")), batch)


def _get_pending_or_last_batch_pages(
    warehouse: Warehouse, pages: DataFrame
) -> DataFrame:
    """Return pending pages, falling back to the last batch if all its runs are still available."""
    pending_pages = get_unextracted_pages(warehouse, pages)
    extracted_batches = list_extracted_batches(warehouse)
    if extracted_batches and pending_pages.isEmpty():
        last_batch_pages = get_extracted_pages(warehouse, pages, extracted_batches[-1])
        if batch_of(last_batch_pages) == extracted_batches[-1]:
            return last_batch_pages
    return pending_pages


def extract_new_activities(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Extract and export activities newer than each athlete's watermark, then advance it.

    Returns one row per extracted document. If there are no new runs, the last extraction is rerun,
    overwriting its export without duplicating log entries. If the runs contain no new data, no
    export or log entry is written.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    for extracted_batch in list_extracted_batches(warehouse):
        if not warehouse.watermark_log.has_applied(extracted_batch):
            advance_watermarks(warehouse, extracted_batch)
    landed = flatten_batch(
        _get_pending_or_last_batch_pages(warehouse, warehouse.input("api_pages"))
    )
    runs = get_new_runs(warehouse, landed)
    if runs.isEmpty():
        quarantine_pages(warehouse, landed)
    else:
        export_runs(warehouse, landed, runs)
        advance_watermarks(warehouse, landed.batch)
    return get_new_documents(landed, runs).select(*EXTRACTED_COLUMNS)


def extract_with_lookback(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Extract activities with a lookback window to capture late uploads.

    Exports and returns the latest fetch per id of activities that start after the athlete's latest
    loaded start time minus ``lookback_days``. Page order and the watermark log are ignored.
    Refetching an activity is safe because the load upserts by id.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    landed = flatten_batch(warehouse.input("api_pages"))
    watermarks = derive_watermarks_from_production(
        warehouse.activities(), timedelta(days=lookback_days)
    )
    documents_with_id = landed.flattened.drop("body").filter(has_id())
    recent_documents = with_watermark(documents_with_id, watermarks).filter(
        "start_date > watermark"
    )
    documents, _ = run_concurrently(
        spark,
        partial(
            materialized,
            get_latest_per_key(recent_documents, ["id"], ["fetched_at", "request_id"]),
        ),
        partial(quarantine_pages, warehouse, landed, "id", "start_date"),
    )
    warehouse.exports.export(
        documents, to_date("run_at"), Batch(f"lookback-{landed.batch.name}")
    )
    return documents.select(*EXTRACTED_COLUMNS)


def flatten_activity_documents(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten each landed document into a typed activity row and quarantine all other pages."""
    warehouse = Warehouse(spark, sf_dir, root)
    landed = flatten_batch(warehouse.input("api_pages"))
    quarantine_pages(warehouse, landed)
    return filter_document_pages(landed.flattened).select(*EXTRACTED_COLUMNS)


def export_activities_round_trip(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write production to the lake as weekly exports and return the rows read back from them.

    Each activity is exported under the first Sunday after its start date. Values round-trip
    unchanged, except that empty strings become null and start times are truncated to seconds.
    Extraction exports are not modified.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    exports = warehouse.exports
    batch = Batch("write-back")
    next_sunday = next_day(to_date("start_date"), "Sun")
    export_rows = (
        warehouse.activities().replace("", None).withColumn("sunday", next_sunday)
    )
    return exports.export(
        rebalance_for_write(export_rows, "sunday"), col("sunday"), batch
    ).read_batch(batch)
