"""Weekly counts, drift alerts and kudos deltas, updated incrementally from the activity feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    split,
    struct,
    to_date,
    unix_date,
    when,
)

from pacehouse.functions.dates import week_start
from pacehouse.functions.measures import has_id, has_kudos, is_dated, coalesce_zero
from pacehouse.functions.stats import Z_SCORE_THRESHOLD, z_score
from pacehouse.operators.joins import lookup, semi_join, union_by_name
from pacehouse.operators.ordered import with_balanced_blocks, with_preceding_aggregates
from pacehouse.operators.reuse import materialized_briefly
from pacehouse.quality.history import athlete_baselines
from pacehouse.schema import BIGINT, DATE, DOUBLE, FEED_ORDER, TEXT, make_schema
from pacehouse.streaming.extremes import (
    EVENT_COLUMNS,
    to_sortable_string,
    sortable_feed_order,
)
from pacehouse.streaming.job import (
    UpdateStreamJob,
    collect_distinct_dates,
    add_stored_totals,
)
from pacehouse.warehouse import Batch, Warehouse

WEEKLY_COUNTS_SCHEMA = make_schema(
    week_start=DATE, activity_count=BIGINT, on_time_count=BIGINT, late_count=BIGINT
)
DRIFT_ALERTS_SCHEMA = make_schema(
    athlete_id=BIGINT, week_start=DATE, new_count=BIGINT, z_score=DOUBLE, status=TEXT
)
KUDOS_GAINS_SCHEMA = make_schema(
    athlete_id=BIGINT,
    received_day=DATE,
    message_count=BIGINT,
    kudos_gained=BIGINT,
    kudos_lost=BIGINT,
)

_KUDOS_READING_COLUMNS = [*FEED_ORDER, "athlete_id", "kudos_count"]


class WeeklyCounts(UpdateStreamJob):
    """Counts distinct activities per week, and how many arrived before the week ended.

    An activity is added to the total by the micro-batch that first sees it, and to the on-time
    count by the one that first sees it on time, so neither count ever decreases. The state tracks
    whether any message arrived on time, per activity and week.
    """

    name = "weekly_counts"
    reads = "activity_feed"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        self.last_table = warehouse.table(self.name).create(
            WEEKLY_COUNTS_SCHEMA, keys=["week_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_on_time = week_start("received_at") <= week_start("start_date")
        events = _to_state_events(
            stream.filter(is_dated()), unix_date(week_start("start_date")), is_on_time
        )
        weekly_changes = self.remembering(events).select(
            "sign", explode("slots").alias("week", "on_time")
        )
        return weekly_changes.withColumn(
            "week_start", expr("date_from_unix_date(int(week))")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        deltas = batch_df.groupBy("week_start").agg(
            F.sum("sign").alias("activity_count"),
            F.sum(expr("if(boolean(on_time.greatest), sign, 0)")).alias(
                "on_time_count"
            ),
        )
        counts = (
            union_by_name(self.last_table.read(), deltas)
            .groupBy("week_start")
            .agg(*(F.sum(name).alias(name) for name in deltas.columns[1:]))
            .withColumn("late_count", col("activity_count") - col("on_time_count"))
        )
        self.last_table.replace(counts, batch)


class DriftAlerts(UpdateStreamJob):
    """Scores each athlete's weekly count of activities that were not in production at first start.

    An activity is counted in the week of its earliest message, and is reassigned if an earlier
    message arrives late. The state tracks the earliest week per activity id and athlete, and flags
    the ids that were already in production.
    """

    name = "drift_alerts"
    reads = "activity_feed"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        self.baselines = warehouse.table("alert_baselines")
        self.baselines.replace(
            athlete_baselines(warehouse.activities()), Batch("first start")
        )
        keys = ["athlete_id", "week_start"]
        self.last_table = warehouse.table(self.name).create(DRIFT_ALERTS_SCHEMA, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        def build_seed_events(production_df: DataFrame) -> DataFrame:
            return _to_state_events(production_df, lit("known"), lit(""))

        week = unix_date(week_start("received_at")).cast("bigint")
        events = _to_state_events(
            stream, col("athlete_id"), concat_ws(",", to_sortable_string(week), week)
        )
        return (
            self.remembering(events, build_seed_events)
            .filter("NOT map_contains_key(slots, 'known')")
            .select("sign", explode("slots").alias("athlete", "weeks"))
            .selectExpr(
                "bigint(athlete) AS athlete_id",
                "date_from_unix_date(int(split_part(weeks.least, ',', 2))) AS week_start",
                "sign AS new_count",
            )
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with materialized_briefly(batch_df) as deltas:
            counts = add_stored_totals(
                self.last_table, deltas, collect_distinct_dates(deltas, "week_start")
            )
            self.last_table.put(self._scored(counts), batch)

    def _scored(self, counts: DataFrame) -> DataFrame:
        score = col("z_score")
        status = (
            when(score > Z_SCORE_THRESHOLD, "alert")
            .when(score.isNull(), "unknown")
            .otherwise("ok")
        )
        return (
            lookup(counts, self.baselines.read(), ["athlete_id"])
            .withColumn("z_score", z_score("new_count", "count_mean", "count_std"))
            .withColumn("status", status)
        )

    def result(self) -> DataFrame:
        return self.last_table.read().filter("new_count > 0")


class KudosGains(UpdateStreamJob):
    """Sums the deltas between each activity's consecutive kudos counts, per athlete and day.

    A late message can fall between any two others, so all readings are stored in a narrow table
    partitioned by day. The state tracks each activity's first and last reading per day. A
    micro-batch therefore reads only the partitions of its own messages, and adds the difference
    between the deltas with and without those messages. The readings are committed last, so a replay
    identifies the same messages as new.
    """

    name = "kudos_gains"
    reads = "activity_feed"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        self.totals = warehouse.table(self.name).create(
            KUDOS_GAINS_SCHEMA, ["athlete_id", "received_day"]
        )
        readings_schema = self.output.drop("is_stored").schema
        self.last_table = warehouse.table("kudos_readings").create(
            readings_schema, partitioned_by="day"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union incoming messages with their activities' first and last stored readings per day."""
        readings = stream.filter(has_id() & has_kudos()).select(
            "id", *_KUDOS_READING_COLUMNS
        )
        encoded_reading = concat_ws(",", sortable_feed_order(), *_KUDOS_READING_COLUMNS)
        events = _to_state_events(readings, to_date("received_at"), encoded_reading)
        boundaries_expr = "explode(concat(map_values(slots).least, map_values(slots).greatest)) AS written"
        fields = [
            split("written", ",")[index]
            .cast(readings.schema[name].dataType)
            .alias(name)
            for index, name in enumerate(_KUDOS_READING_COLUMNS, start=1)
        ]
        stored_df = (
            self.remembering(events)
            .filter("sign < 0")
            .selectExpr("key AS id", boundaries_expr)
        )
        return union_by_name(
            readings, stored_df.select("id", *fields, lit(True).alias("is_stored"))
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        day = to_date("received_at")
        with materialized_briefly(batch_df) as incoming_df:
            days = collect_distinct_dates(incoming_df.filter("is_stored IS NULL"), day)
            with materialized_briefly(
                self._with_neighbours(incoming_df, days)
            ) as messages:
                deltas = _kudos_delta_changes(messages)
                changed_days = collect_distinct_dates(messages, day)
                self.totals.put(
                    add_stored_totals(self.totals, deltas, changed_days), batch
                )
                new_readings = messages.filter("NOT is_stored").drop("is_stored")
                dated_readings = new_readings.withColumn("day", day.cast("string"))
                self.last_table.append_to_partitions(dated_readings, "day", batch)

    def _with_neighbours(self, incoming_df: DataFrame, days: list[date]) -> DataFrame:
        """Deduplicate new messages and include at least their stored predecessors and successors."""
        same_day_readings = self.last_table.read_partitions(
            {day.isoformat() for day in days}
        )
        stored_df = semi_join(same_day_readings, incoming_df, ["id"]).withColumn(
            "is_stored", lit(True)
        )
        grouped = union_by_name(incoming_df, stored_df).groupBy(
            "id", *_KUDOS_READING_COLUMNS
        )
        return grouped.agg((count("is_stored") > 0).alias("is_stored"))

    def result(self) -> DataFrame:
        return self.totals.read()


def _to_state_events(df: DataFrame, slot: Column, value: Column) -> DataFrame:
    """Convert rows that have an id to events for `UpdateStreamJob.remembering`."""
    string_columns = (column.cast("string") for column in (slot, value))
    return df.filter(has_id()).select("id", *string_columns).toDF(*EVENT_COLUMNS)


def _kudos_delta_changes(messages: DataFrame) -> DataFrame:
    """Compute each message's contribution to the totals, minus its previous one if ``is_stored``."""
    is_stored = col("is_stored")
    reading = struct(*FEED_ORDER, "kudos_count")
    with_previous_df = with_preceding_aggregates(
        with_balanced_blocks(messages, ["id"], FEED_ORDER),
        ["id"],
        FEED_ORDER,
        previous=(F.max, reading),
        stored_previous=(F.max, when(is_stored, reading)),
    )
    new_delta = _kudos_delta("previous")
    old_delta = _kudos_delta("stored_previous")
    return with_previous_df.select(
        "athlete_id",
        to_date("received_at").alias("received_day"),
        *(
            (new_delta[name] - when(is_stored, old_delta[name]).otherwise(0)).alias(
                name
            )
            for name in new_delta
        ),
    )


def _kudos_delta(previous_col: str) -> dict[str, Column]:
    delta = col("kudos_count").cast("bigint") - coalesce_zero(
        f"{previous_col}.kudos_count"
    )
    return {
        "message_count": lit(1),
        "kudos_gained": greatest(delta, lit(0)),
        "kudos_lost": greatest(-delta, lit(0)),
    }


def stream_weekly_counts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally count distinct activities per week, and how many arrived after their week."""
    return WeeklyCounts(Warehouse(spark, sf_dir, root)).catch_up()


def stream_drift_alerts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally score each athlete's weekly count of new activities against their baseline.

    The status is alert, ok, or unknown if there is too little history or variance for a z-score.
    """
    return DriftAlerts(Warehouse(spark, sf_dir, root)).catch_up()


def stream_kudos_gains(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the feed's cumulative kudos counts to kudos gained and lost per athlete and day."""
    return KudosGains(Warehouse(spark, sf_dir, root)).catch_up()
