"""Deduplication of the production table by id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from pacehouse.functions.measures import has_id
from pacehouse.operators.joins import lookup, union_by_name
from pacehouse.operators.reuse import materialized
from pacehouse.parallel import run_concurrently
from pacehouse.plans.consumers import keep_consumers_current
from pacehouse.warehouse import Batch, Warehouse


def select_best_records(candidates: DataFrame) -> DataFrame:
    """Return the record with the most kudos for each id, as a ``winner`` struct.

    Kudos increase over time, so they indicate recency. Ties go to the greatest full-row struct.
    """
    row_struct = struct(*candidates.drop("count").columns)
    best_record = max_by(row_struct, struct("kudos_count", row_struct))
    return candidates.filter(has_id()).groupBy("id").agg(best_record.alias("winner"))


def get_discarded_duplicates(
    candidates: DataFrame, best_records: DataFrame
) -> DataFrame:
    """Return the distinct rows removed by deduplication, each with a ``removed_copies`` count."""
    is_retained = struct(*candidates.drop("count").columns).eqNullSafe(col("winner"))
    return (
        lookup(candidates, best_records, ["id"])
        .withColumn("removed_copies", col("count") - is_retained.cast("bigint"))
        .filter("removed_copies > 0")
        .drop("count", "winner")
    )


def repair_duplicate_ids(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate production by id so that the duplicate check passes again.

    Returns the stored production table with each id's original row count in ``copies``. Discarded
    duplicates and rows without an id are quarantined. Ids are counted first so that only rows with
    duplicate or null ids need a full-row comparison.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    production = warehouse.production
    base_version = production.latest()
    df = production.rows_of(base_version)

    id_counts = df.groupBy("id").agg(count("*").alias("copies"))
    invalid_ids = materialized(id_counts.filter("copies > 1 OR id IS NULL"))
    candidates = (
        lookup(df, invalid_ids, ["id"], "left_semi").groupBy(*df.columns).count()
    )
    candidates = materialized(candidates)
    best_records = select_best_records(candidates)
    deduplicated = union_by_name(
        lookup(df, invalid_ids, ["id"], "left_anti"), best_records.select("winner.*")
    )

    quarantine = warehouse.quarantine("duplicates")
    batch = Batch(f"version-{base_version.number}")
    folders, _ = run_concurrently(
        spark,
        partial(production.write_in_layout, base_version, deduplicated),
        partial(
            quarantine.replace_batch,
            get_discarded_duplicates(candidates, best_records),
            batch,
        ),
    )
    new_version = production.publish(
        base_version.followed_by("repair", folders=folders, overlays=[])
    )
    keep_consumers_current(warehouse)
    return lookup(production.rows_of(new_version), invalid_ids, ["id"]).fillna(
        {"copies": 1}
    )
