"""Streaming ingestion of landed API pages, export records and feed messages.

Accepted and quarantined rows are two partitions of one sink, so they are committed atomically.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from pacehouse.functions.measures import is_dated, sum_or_zero
from pacehouse.plans.extraction import EXTRACTED_COLUMNS, get_rejected_pages
from pacehouse.plans.watermarks import get_current_watermarks, with_watermark
from pacehouse.sources.documents import flatten_pages
from pacehouse.sources.records import (
    good_records,
    is_valid_record,
    parse_records,
    get_rejected_records,
)
from pacehouse.streaming.job import AppendStreamJob, UpdateStreamJob
from pacehouse.warehouse import Batch, Warehouse

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _route(is_valid: Column) -> Column:
    return when(is_valid, ACCEPTED).otherwise(QUARANTINED)


class PageIngest(AppendStreamJob):
    """Appends every document that is newer than its athlete's watermark.

    Watermarks are snapshotted from the log when the job first starts, so micro-batches neither scan
    the full log nor see later updates to it.
    """

    name = "page_ingest"
    reads = "api_pages"
    partition_by = ("route",)

    def transform(self, stream: DataFrame) -> DataFrame:
        watermarks = self.warehouse.table("ingest_watermarks").replace(
            get_current_watermarks(self.warehouse.watermark_log.read()),
            Batch("first start"),
        )
        pages = flatten_pages(stream).withColumn("body", when(~is_dated(), col("body")))
        return (
            with_watermark(pages, watermarks.read())
            .filter("start_date IS NULL OR start_date > watermark")
            .withColumn("route", _route(is_dated()))
        )

    def result(self) -> DataFrame:
        return self.stored().filter(col("route") == ACCEPTED).select(*EXTRACTED_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return pages that are missing a document or a start date, with their raw bodies."""
        return get_rejected_pages(
            self.stored().filter(col("route") == QUARANTINED), "start_date"
        )


class ExportLoad(AppendStreamJob):
    """Appends valid records to the staging area and invalid records to quarantine."""

    name = "export_load"
    reads = "export_lines"
    partition_by = ("route",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_records(stream).withColumn("route", _route(is_valid_record()))

    def result(self) -> DataFrame:
        return good_records(self.stored().filter(col("route") == ACCEPTED))

    def quarantined(self) -> DataFrame:
        """Return invalid records with their rejection reason and raw text."""
        return get_rejected_records(self.stored().filter(col("route") == QUARANTINED))


class ExportTotals(UpdateStreamJob):
    """Streams the committed output of `ExportLoad` and aggregates it per date and athlete."""

    name = "export_totals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, ExportLoad(warehouse).stored_as_stream())
        keys = ["export_date", "athlete_id"]
        self.last_table = warehouse.table(self.name).create(self.output.schema, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("export_date", "athlete_id").agg(
            count_if(is_valid_record()).alias("loaded_rows"),
            count_if(~is_valid_record()).alias("rejected_rows"),
            sum_or_zero(when(is_valid_record(), col("kudos_count"))).alias(
                "total_kudos"
            ),
            F.max(when(is_valid_record(), col("start_date"))).alias("last_start"),
        )


class MessageLog(AppendStreamJob):
    """Appends messages deduplicated by ``message_id``, however late the duplicates arrive."""

    name = "message_log"
    reads = "activity_feed"

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["message_id"])

    def result(self) -> DataFrame:
        return self.stored()


def stream_ingest_pages(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the pages that have landed since the last run, and return all documents so far.

    Pages are filtered independently: unlike in the weekly job, an old document does not stop
    extraction.
    """
    return PageIngest(Warehouse(spark, sf_dir, root)).catch_up()


def stream_load_exports(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Stage or quarantine export records as they land, and return totals per date and athlete."""
    warehouse = Warehouse(spark, sf_dir, root)
    ExportLoad(warehouse).start().awaitTermination()
    return ExportTotals(warehouse).catch_up()


def stream_drop_redeliveries(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed into a message log, and return the log."""
    return MessageLog(Warehouse(spark, sf_dir, root)).catch_up()
