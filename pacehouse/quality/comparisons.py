"""Change detection and reconciliation between two versions of the same activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from pacehouse.functions.measures import has_id, sum_or_zero
from pacehouse.operators.joins import semi_join, union_with_source
from pacehouse.operators.reuse import materialized
from pacehouse.operators.upsert import get_latest_per_key, get_replaced_rows
from pacehouse.schema import DOUBLE, FEED_ORDER, RECORD_ORDER
from pacehouse.sources.records import good_records, parse_records
from pacehouse.warehouse import Warehouse


def preview_load(production: DataFrame, staged: DataFrame) -> DataFrame:
    """Report how many rows the upsert would delete and which columns would change per staged id."""
    deleted = materialized(get_replaced_rows(production, staged))
    row_counts = (
        union_with_source("is_staged", {True: staged.filter(has_id()), False: deleted})
        .groupBy("id")
        .agg(
            count_if("is_staged").alias("staged_rows"),
            count_if(~col("is_staged")).alias("deleted_rows"),
        )
    )
    changes = col("changed_columns")
    kind = (
        when(changes.isNull(), "new")
        .when(changes == "", "unchanged")
        .otherwise("changed")
    )
    column_diffs = find_changed_columns(deleted, semi_join(staged, deleted, ["id"]))
    return row_counts.join(column_diffs, "id", "left").select(
        *row_counts.columns, kind.alias("change_kind"), changes
    )


def find_changed_columns(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the columns whose value sets differ per id, as comma-separated ``changed_columns``.

    Values are exploded and compared as rows, to avoid collecting all of an id's values in one task.
    """
    # Adding zero turns -0.0 into 0.0, so that equal numbers cast to equal strings.
    string_casts = ", ".join(
        (
            f"string({field.name} + 0)"
            if field.dataType == DOUBLE
            else f"string({field.name})"
        )
        for field in new_df.schema
    )
    is_unmatched = F.min("is_new") == F.max("is_new")
    changed_cols = F.filter(
        lit(new_df.columns), lambda _, idx: bit_get("differs", idx) == 1
    )
    return (
        union_with_source("is_new", {False: old_df, True: new_df})
        .selectExpr(
            "id", "is_new", f"posexplode(array({string_casts})) AS (position, value)"
        )
        .groupBy("id", "position", "value")
        .agg(is_unmatched.cast("bigint").alias("differs"))
        .groupBy("id")
        .agg(expr("bit_or(shiftleft(differs, position))").alias("differs"))
        .select("id", array_join(changed_cols, ",").alias("changed_columns"))
    )


def reconcile(feed: DataFrame, export_records: DataFrame) -> DataFrame:
    """Compare the latest activity versions in the feed and the exports, aggregated per athlete."""
    key_cols = ["athlete_id", "id"]

    def get_latest_versions(
        df: DataFrame, order_cols: list[str], source_name: str
    ) -> DataFrame:
        projected = df.filter(has_id()).select(
            *key_cols, *order_cols, "start_date", "kudos_count"
        )
        version = struct("start_date", "kudos_count").alias(source_name)
        return get_latest_per_key(projected, key_cols, order_cols).select(
            *key_cols, version
        )

    feed_row = col("fed")
    export_row = col("exported")
    in_both = feed_row.isNotNull() & export_row.isNotNull()
    same_start = feed_row.start_date.eqNullSafe(export_row.start_date)
    return (
        get_latest_versions(feed, FEED_ORDER, "fed")
        .join(
            get_latest_versions(export_records, RECORD_ORDER, "exported"),
            key_cols,
            "full",
        )
        .groupBy("athlete_id")
        .agg(
            count_if(export_row.isNull()).alias("feed_only"),
            count_if(feed_row.isNull()).alias("exports_only"),
            count_if(in_both).alias("in_both"),
            count_if(in_both & ~same_start).alias("start_differs"),
            sum_or_zero(
                feed_row.kudos_count.cast("bigint") - export_row.kudos_count
            ).alias("kudos_gap"),
        )
    )


def upsert_change_report(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Preview the upsert of the staged batch, classifying each id as new, unchanged or changed."""
    warehouse = Warehouse(spark, sf_dir, root)
    return preview_load(warehouse.activities(), warehouse.staged())


def rows_deleted_by_load(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return production rows that loading the staged batch would delete, for review or backup."""
    warehouse = Warehouse(spark, sf_dir, root)
    return get_replaced_rows(warehouse.activities(), warehouse.staged())


def reconcile_feed_with_exports(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the streaming feed with the weekly exports before a cutover.

    For each athlete, count the ids in one or both sources, and report differences for matched ids.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    export_records = good_records(parse_records(warehouse.input("export_lines")))
    return reconcile(warehouse.input("activity_feed"), export_records)
