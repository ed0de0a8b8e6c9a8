"""Load a backlog of exports as one published version per date, and roll back a load."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    count,
    lit,
)

from pacehouse.functions.measures import has_id, sum_or_zero
from pacehouse.operators.joins import union_by_name
from pacehouse.operators.reuse import materialized_briefly
from pacehouse.operators.upsert import get_replaced_rows, with_replacing_batch
from pacehouse.parallel import run_concurrently
from pacehouse.plans.consumers import keep_consumers_current
from pacehouse.plans.staging import get_export_batch, quarantine_by_date
from pacehouse.schema import INT, TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.sources.records import good_records, parse_records, get_rejected_records
from pacehouse.warehouse import Version, VersionedTable, Warehouse
from pacehouse.warehouse.history import explode_versions, read_version_rows
from pacehouse.warehouse.production import MONTH, ProductionTable, make_bucketed_join
from pacehouse.warehouse.versions import parse_partition_value

# The number of folders written per pass grows quadratically with the number of dates.
DATES_PER_PASS = 8

_VALIDITY_COLUMNS = ("added_by", "replaced_by")


def list_export_dates(lines: DataFrame) -> list[date]:
    """Return the distinct export dates, oldest first."""
    return sorted(day for (day,) in lines.select("export_date").distinct().collect())


def filter_lines_by_dates(lines: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter lines to the given consecutive export dates."""
    return lines.filter(col("export_date").between(dates[0], dates[-1]))


def load_backlog(
    warehouse: Warehouse,
    lines: DataFrame,
    on_published: Callable[[Sequence[date], DataFrame], None] | None = None,
) -> list[date]:
    """Load pending export dates into production, oldest first, and return those dates.

    Each date is published as its own version, which also marks it as loaded, so the job can safely
    stop after any date. After each pass over production, ``on_published`` is called with the
    published dates and their valid records.
    """
    production = warehouse.production
    with warehouse.lease() as lease:
        dates = list_export_dates(lines)
        pending_dates = [
            day for day in dates if not production.has_applied(get_export_batch(day))
        ]
        if pending_dates and pending_dates != dates[-len(pending_dates) :]:
            raise ValueError(
                f"the export of {pending_dates[0]} would overwrite later loads; roll those back first"
            )
        for pass_dates in batched(pending_dates, DATES_PER_PASS):
            with materialized_briefly(
                parse_records(filter_lines_by_dates(lines, pass_dates))
            ) as parsed:
                drafts = list(_prepare_loads(warehouse, parsed, pass_dates))
                lease.renew()
                for draft in drafts:
                    production.publish(draft)
                if on_published:
                    on_published(pass_dates, good_records(parsed))
    return pending_dates


def _prepare_loads(
    warehouse: Warehouse, parsed: DataFrame, dates: Sequence[date]
) -> Iterator[Version]:
    """Yield draft versions for consecutive loads, rewriting production only once.

    Rows are partitioned by validity range, from the load that adds them to the load that replaces
    them. Each date's version references the partition folders that are valid on that date.
    """
    production = warehouse.production
    version = production.latest()
    load_number_expr = array_position(lit(list(dates)), col("export_date"))
    records = (
        good_records(parsed)
        .withColumn("added_by", load_number_expr)
        .drop("line_id", "export_date")
    )
    write = _write_months if version.partitioned_by == MONTH else _write_buckets
    (shared_folders, validity_folders), _ = run_concurrently(
        warehouse.spark,
        partial(write, production, version, records, len(dates)),
        partial(quarantine_by_date, warehouse, "records", get_rejected_records(parsed)),
    )
    for load_number, day in enumerate(dates, start=1):
        folders = shared_folders + [
            folder
            for folder in validity_folders
            if load_number in _parse_validity_range(folder)
        ]
        version = version.followed_by(
            "load", get_export_batch(day), folders=folders, overlays=[]
        )
        yield version


def _write_buckets(
    production: ProductionTable, base: Version, records: DataFrame, loads: int
) -> Sequence[list[str]]:
    """Write a bucketed table and return the folders without and with a validity range.

    A single join determines the validity range of every existing row.
    """
    never_replaced = {"replaced_by": loads + 1}
    first_loads = records.groupBy("id").agg(F.min("added_by").alias("replaced_by"))
    join_first_loads = make_bucketed_join(first_loads, "left")

    def with_validity_range(existing_rows: DataFrame) -> DataFrame:
        retained_rows = (
            join_first_loads(existing_rows)
            .fillna(never_replaced)
            .filter("replaced_by > 1")
        )
        return retained_rows.withColumn("added_by", lit(0))

    added_rows = with_replacing_batch(records, records).fillna(never_replaced)
    return [], production.write_by_id(
        base, with_validity_range, added_rows, *_VALIDITY_COLUMNS
    )


def _write_months(
    production: ProductionTable, base: Version, records: DataFrame, loads: int
) -> Sequence[list[str]]:
    """Like `_write_buckets`, for a month-partitioned table. Unaffected rows stay in place."""
    affected_rows = records
    if loads > 1:
        superseded_rows = get_replaced_rows(
            production.rows_of(base), records.filter("added_by > 1")
        )
        affected_rows = union_by_name(
            superseded_rows.withColumn("added_by", lit(0)), records
        )
    versioned_rows = with_replacing_batch(affected_rows, records).fillna(
        {"replaced_by": loads + 1}
    )
    write_retained = partial(production.write_surviving_months, base, records)
    visible_rows = versioned_rows.filter("replaced_by > 1")
    write_versioned = partial(
        production.write_in_layout, base, visible_rows, *_VALIDITY_COLUMNS
    )
    return run_concurrently(production.spark, write_retained, write_versioned)


def _parse_validity_range(folder: str) -> range:
    return range(
        *(int(parse_partition_value(folder, column)) for column in _VALIDITY_COLUMNS)
    )


def version_statistics(production: VersionedTable) -> DataFrame:
    """Compute each version's row count, distinct id count and total kudos from its data files."""
    versions = production.history()
    rows = read_version_rows(production, versions)
    totals = rows.groupBy("held_by").agg(
        count("*").alias("row_count"), F.sum("kudos_count").alias("total_kudos")
    )
    id_counts = (
        rows.filter(has_id())
        .groupBy("id")
        .agg(array_join(collect_set("held_by"), ",").alias("held_by"))
        .groupBy("held_by")
        .agg(count("*").alias("distinct_ids"))
    )
    metric_cols = ("row_count", "distinct_ids", "total_kudos")
    version_log = create_small_dataframe(
        production.spark,
        [(version.number, version.operation, version.batch) for version in versions],
        make_schema(version_number=INT, operation=TEXT, batch=TEXT),
    )
    return (
        union_by_name(
            version_log,
            union_by_name(totals, id_counts).select(
                explode_versions().alias("version_number"), *metric_cols
            ),
        )
        .groupBy("version_number")
        .agg(
            *(F.max(name).alias(name) for name in ("operation", "batch")),
            *(sum_or_zero(name).alias(name) for name in metric_cols),
        )
    )


def catch_up_missed_weeks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load pending exports, oldest first, and return the stored production table.

    Each date's valid records are upserted by id. Invalid records are quarantined.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    load_backlog(warehouse, warehouse.input("export_lines"))
    keep_consumers_current(warehouse)
    return warehouse.activities()


def publish_and_roll_back(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each pending export as a version, roll back the last, and return version statistics.

    The rollback creates a new version, so the reverted load stays readable by its version number.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.production
    if load_backlog(warehouse, warehouse.input("export_lines")):
        production.roll_back(production.latest().number - 1)
    keep_consumers_current(warehouse)
    version_stats = version_statistics(production).withColumn(
        "batch", col("batch").try_cast("date")
    )
    return version_stats.withColumnRenamed("batch", "export_date")
