"""Audits of source API responses, the watermark log, and activities missed by extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    lit,
    nullif,
    when,
)

from pacehouse.functions.dates import seconds_between
from pacehouse.functions.measures import has_id, sum_or_zero
from pacehouse.operators.joins import union_by_name, with_totals
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.reuse import materialized
from pacehouse.operators.upsert import get_new_rows
from pacehouse.plans.extraction import (
    RUN_KEY,
    find_runs_with_new_data,
    with_extracted_flag,
)
from pacehouse.plans.watermarks import (
    get_current_watermarks,
    coalesce_watermark,
    with_watermark,
)
from pacehouse.sources.documents import (
    DOCUMENT,
    DOCUMENT_SCHEMA,
    EMPTY,
    FAILED,
    extract_document_shapes,
    flatten_pages,
    filter_document_pages,
)
from pacehouse.sources.records import good_records, parse_records
from pacehouse.warehouse import Warehouse

PAGES_PER_BLOCK = 4096


def profile_document_keys(pages: DataFrame) -> DataFrame:
    """Count documents by top-level key and value type.

    Most documents have the same shape, so they are aggregated by shape before exploding the keys.
    """
    shape_counts = materialized(
        extract_document_shapes(pages).groupBy("keys", "kinds").count()
    )
    # For duplicate keys, keep only the last value.
    entries = expr(
        """
        if(size(array_distinct(keys)) = size(keys), arrays_zip(keys, kinds), filter(
            arrays_zip(keys, kinds),
            (entry, at) -> NOT array_contains(slice(keys, at + 2, size(keys)), entry.keys)))"""
    )
    key_counts = (
        shape_counts.select("count", inline(entries).alias("key_name", "value_kind"))
        .groupBy("key_name", "value_kind")
        .agg(F.sum("count").alias("document_count"))
    )
    return with_totals(
        key_counts, shape_counts.agg(F.sum("count").alias("documents"))
    ).select(
        *key_counts.columns,
        (col("document_count") / col("documents")).alias("document_share"),
        col("key_name").isin(DOCUMENT_SCHEMA.names).alias("extracted"),
    )


def audit_runs(pages: DataFrame) -> DataFrame:
    """Count requests by outcome, missing pages and out-of-order documents for each run."""
    kind = col("page_kind")
    page = col("page")
    request_count = col("count")
    responses = flatten_pages(pages, ["start_date"]).groupBy(
        *RUN_KEY, "page", "page_kind", "start_date"
    )
    delivered_page = when((kind != FAILED) & (page >= 1), page)
    # Sort responses for the same page newest first, so they do not flag each other as out of order.
    age = col("run_at") - col("start_date")
    running_stats = with_preceding_aggregates(
        materialized(responses.count()).withColumns(
            {"block": floor(page / PAGES_PER_BLOCK), "age": age}
        ),
        RUN_KEY,
        ["page", "age", "page_kind"],
        oldest_before=(F.min, col("start_date")),
        delivered_before=(F.max, delivered_page),
    )
    delivered_page_count = count(nullif(delivered_page, col("delivered_before")))
    is_out_of_order = col("start_date") > col("oldest_before")
    return running_stats.groupBy(*RUN_KEY).agg(
        F.sum(request_count).alias("request_count"),
        *(
            sum_or_zero(when(kind == outcome, request_count)).alias(f"{outcome}_count")
            for outcome in (DOCUMENT, EMPTY, FAILED)
        ),
        F.max(page).alias("last_page"),
        (greatest(F.max(page), lit(0)) - delivered_page_count).alias("missing_pages"),
        sum_or_zero(when(is_out_of_order, request_count)).alias("out_of_order"),
    )


def audit_watermark_log(watermark_log: DataFrame, production: DataFrame) -> DataFrame:
    """Report each athlete's log entry count, longest gap, and row count after the watermark."""
    last_updated = col("last_updated")
    distinct_entries = (
        with_balanced_blocks(watermark_log, ["athlete_id"], ["last_updated"])
        .groupBy("athlete_id", "block", "last_updated")
        .count()
    )
    entries = with_preceding_aggregates(
        distinct_entries,
        ["athlete_id"],
        ["last_updated"],
        previous=(F.max, last_updated),
    )
    flagged_activities = with_watermark(
        production, get_current_watermarks(watermark_log)
    ).select("athlete_id", (col("start_date") > col("watermark")).alias("beyond"))
    longest_gap = F.max(seconds_between(col("previous"), last_updated))
    return (
        union_by_name(entries, flagged_activities)
        .groupBy("athlete_id")
        .agg(
            sum_or_zero("count").alias("log_rows"),
            F.min(last_updated).alias("first_updated"),
            coalesce_watermark(F.max(last_updated)).alias("watermark"),
            longest_gap.cast("bigint").alias("longest_gap_seconds"),
            count_if("beyond").alias("rows_after_watermark"),
        )
    )


def find_missed_activities(
    pages: DataFrame, watermark_log: DataFrame, *ingested: DataFrame
) -> DataFrame:
    """Find activities skipped by the watermark cutoff and absent from all ``ingested`` tables."""
    watermarks = get_current_watermarks(watermark_log)
    flattened = flatten_pages(pages, ["id", "start_date"])
    documents = materialized(
        filter_document_pages(flattened).select(*RUN_KEY, "page", "id", "start_date")
    )
    flagged = with_extracted_flag(
        documents, find_runs_with_new_data(documents, watermarks)
    )
    skipped = materialized(
        flagged.filter(has_id() & ~col("extracted"))
        .groupBy("athlete_id", "id")
        .agg(F.max("start_date").alias("start_date"))
    )
    known_ids = union_by_name(
        *(df.select("id") for df in (flagged.filter("extracted"), *ingested))
    )
    is_late = col("start_date") <= col("watermark")
    return with_watermark(get_new_rows(skipped, known_ids), watermarks).select(
        *skipped.columns,
        when(is_late, "behind_watermark").otherwise("beyond_stop").alias("reason"),
    )


def document_key_inventory(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """List the keys and value types observed in source documents, to detect schema drift.

    ``extracted`` indicates whether the key is read during flattening.
    """
    return profile_document_keys(Warehouse(spark, sf_dir, root).input("api_pages"))


def extraction_run_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Audit each run for failed requests, missing pages and out-of-order documents.

    A document is out of order if it starts later than a document on an earlier page.
    """
    return audit_runs(Warehouse(spark, sf_dir, root).input("api_pages"))


def watermark_log_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Read each athlete's watermark, and audit the log against production.

    Long gaps indicate missed runs. Rows after the watermark indicate lost log entries.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return audit_watermark_log(warehouse.watermark_log.read(), warehouse.activities())


def missed_activities(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Find activities that exist in the source but were never ingested into the warehouse.

    They were uploaded late (behind_watermark), or listed after an older activity (beyond_stop).
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return find_missed_activities(
        warehouse.input("api_pages"),
        warehouse.watermark_log.read(),
        warehouse.activities(),
        warehouse.staged(),
        good_records(parse_records(warehouse.input("export_lines"))),
    )
