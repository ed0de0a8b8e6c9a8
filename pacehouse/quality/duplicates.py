"""Detection of duplicate activities, stored under the same id or under different ids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from pacehouse.functions.dates import MICROS_PER_SECOND, epoch_micros, seconds_between
from pacehouse.functions.measures import has_id, is_dated
from pacehouse.operators.joins import lookup, union_with_source
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.reuse import materialized
from pacehouse.parallel import run_concurrently
from pacehouse.warehouse import Warehouse

_START_KEY = ["athlete_id", "start_date"]


def find_duplicate_ids(activities: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count as ``copies``. Nulls are grouped as one id."""
    return activities.groupBy("id").agg(count("*").alias("copies")).filter("copies > 1")


def duplicate_report(activities: DataFrame) -> DataFrame:
    """Return the total and distinct row counts for each duplicate id.

    Duplicate ids are found first, so that only their rows are compared across all columns.
    """
    duplicates = lookup(
        activities, materialized(find_duplicate_ids(activities)), ["id"], "left_semi"
    )
    return (
        duplicates.groupBy(*activities.columns)
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("copies"), count("*").alias("distinct_rows"))
    )


def find_overlap_groups(activities: DataFrame) -> DataFrame:
    """Find groups of an athlete's recordings that overlap in time and have more than one id.

    To avoid pairwise comparison, a single sweep over the start times finds the few involved in an
    overlap. Only those are grouped and joined back to their recordings.
    """
    recordings = activities.filter(has_id() & is_dated() & (col("elapsed_time") > 0))
    start = col("start_date")
    new_group_start = when(~col("continues"), col("start_date"))
    grouped_starts = with_preceding_aggregates(
        _find_overlapping_starts(recordings).withColumn("block", to_date(start)),
        ["athlete_id"],
        ["start_date"],
        last_opened=(F.max, new_group_start),
    ).select(*_START_KEY, coalesce(new_group_start, "last_opened").alias("group_start"))

    end_offset = seconds_between(col("group_start"), start).cast("double") + col(
        "elapsed_time"
    )
    return (
        lookup(recordings, grouped_starts, _START_KEY, "inner")
        .groupBy("athlete_id", "group_start", "id")
        .agg(F.max(end_offset).alias("reach"))
        .groupBy("athlete_id", "group_start")
        .agg(
            F.max("reach").alias("span_seconds"),
            count("*").alias("id_count"),
            F.min("id").alias("first_id"),
        )
        .filter("id_count > 1")
    )


def _find_overlapping_starts(recordings: DataFrame) -> DataFrame:
    """Return the start times involved in an overlap, and whether each ``continues`` a group.

    A start time continues a group if an earlier recording has not yet ended. In that case, the
    previous start time belongs to the same group.
    """
    start = col("start_date")
    start_micros = epoch_micros(col("start_date"))
    distinct_starts = (
        with_balanced_blocks(recordings, ["athlete_id"], ["start_date"])
        .groupBy(*_START_KEY, "block")
        .agg(F.max("elapsed_time").alias("longest"), count("*").alias("recordings"))
    )
    flagged_starts = with_preceding_aggregates(
        distinct_starts,
        ["athlete_id"],
        ["start_date"],
        busy_until=(F.max, start_micros + col("longest") * MICROS_PER_SECOND),
        previous=(F.max, start),
    ).withColumn("continues", coalesce(col("busy_until") > start_micros, lit(False)))
    stack_expr = (
        "stack(2, start_date, continues, if(continues, previous, start_date), false)"
    )
    return materialized(
        flagged_starts.filter("continues OR recordings > 1")
        .selectExpr("athlete_id", f"{stack_expr} AS (start_date, continues)")
        .groupBy(*_START_KEY)
        .agg(F.max("continues").alias("continues"))
    )


def duplicate_activity_ids(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """List the duplicate ids in production and staging, to debug a failed duplicate check.

    An id with one distinct row has exact duplicates; an id with more has conflicting rows.
    """
    tables = Warehouse(spark, sf_dir, root).activity_tables()
    reports = run_concurrently(
        spark, *(partial(duplicate_report, df) for df in tables.values())
    )
    return union_with_source("table_name", dict(zip(tables, reports, strict=True)))


def overlapping_recordings(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Find workouts recorded twice under different ids, which the duplicate check cannot detect.

    A recording's duration is its elapsed time. Back-to-back recordings do not count as overlapping.
    """
    return find_overlap_groups(Warehouse(spark, sf_dir, root).activities())
