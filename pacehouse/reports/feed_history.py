"""Version history and point-in-time kudos from the feed, which production does not retain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    max_by,
    sequence,
    struct,
    when,
)

from pacehouse.functions.measures import has_id, has_kudos, is_dated, coalesce_zero
from pacehouse.operators.joins import lookup, with_totals
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.reuse import materialized
from pacehouse.schema import FEED_ORDER
from pacehouse.warehouse import Warehouse

TRACKED_COLUMNS = ("name", "type", "workout_type", "distance", "start_date")
AGES_IN_HOURS = (6, 24, 168)


def build_version_history(
    feed: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an activity's tracked columns.

    The first pass detects state changes and the second assigns version numbers. Both process
    activities with many messages in blocks to limit skew.
    """
    key_cols = ["id", "block", *FEED_ORDER]
    messages = with_balanced_blocks(feed.filter(has_id()), ["id"], FEED_ORDER)
    state = struct(*tracked_cols)
    with_previous = with_preceding_aggregates(
        messages.select(*key_cols, *tracked_cols).distinct(),
        ["id"],
        FEED_ORDER,
        previous=(F.max, struct(*FEED_ORDER, state.alias("state"))),
    )
    new_state = when(~state.eqNullSafe(col("previous.state")), state)
    changes = materialized(
        with_previous.select(*key_cols, new_state.alias("new_state"))
    )

    change_flag = isnotnull("new_state").cast("int")
    versioned = with_preceding_aggregates(
        changes, ["id"], FEED_ORDER, opened=(F.sum, change_flag)
    ).withColumn("own_version", (coalesce_zero("opened") + change_flag).cast("int"))
    # A message that starts a version also ends the previous one, so emit a row for each.
    message_version = col("own_version")
    affected_versions = sequence(
        greatest(message_version - change_flag, lit(1)), message_version
    )
    in_version = col("version_number") == message_version
    return (
        versioned.withColumn("version_number", explode(affected_versions))
        .groupBy("id", "version_number")
        .agg(
            F.max(when(in_version, col("new_state"))).alias("state"),
            F.min("received_at").alias("valid_from"),
            F.max(when(~in_version, col("received_at"))).alias("valid_to"),
            count_if(in_version).alias("message_count"),
        )
        .select(
            "id", "version_number", "state.*", "valid_from", "valid_to", "message_count"
        )
    )


def kudos_at_ages(
    feed: DataFrame, ages_in_hours: Sequence[int] = AGES_IN_HOURS
) -> DataFrame:
    """Return each activity's latest kudos as of each age, and whether the feed has reached it.

    The as-of lookups use conditional aggregation to avoid sorting or duplicating messages.
    """
    messages = feed.filter(has_id())
    order_key = struct(*FEED_ORDER)
    start_dates = messages.groupBy("id").agg(
        max_by("start_date", order_key).alias("start_date")
    )

    def build_snapshot(age_hours: int) -> Column:
        cutoff = col("start_date") + make_dt_interval(hours=lit(age_hours))
        is_eligible = has_kudos() & (col("received_at") <= cutoff)
        kudos = max_by("kudos_count", when(is_eligible, order_key))
        return struct(
            lit(age_hours).alias("age_hours"),
            kudos.alias("kudos_count"),
            cutoff.alias("moment"),
        )

    snapshots = (
        lookup(
            messages.drop("start_date"), start_dates.filter(is_dated()), ["id"], "inner"
        )
        .groupBy("id", "start_date")
        .agg(array(*map(build_snapshot, ages_in_hours)).alias("readings"))
        .select("id", "start_date", inline("readings"))
    )
    return with_totals(
        snapshots, feed.agg(F.max("received_at").alias("now"))
    ).selectExpr(
        "id", "age_hours", "start_date", "kudos_count", "moment <= now AS matured"
    )


def activity_version_history(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the activity history table, preserving the versions that upserts overwrite.

    A version is valid from its first message until the next version starts. The current version
    has a null ``valid_to``.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return warehouse.store(
        "activity_versions", build_version_history(warehouse.input("activity_feed"))
    )


def kudos_as_of_age(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Look up kudos after 6 hours, a day and a week, to compare activities at the same age."""
    return kudos_at_ages(Warehouse(spark, sf_dir, root).input("activity_feed"))
