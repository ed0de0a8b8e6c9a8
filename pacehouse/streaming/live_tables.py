"""Incremental updates to the production table and the monthly summary from the activity feed.

The state holds each activity's latest message, so an older message that arrives late cannot
overwrite it. Only the activities present in a micro-batch are emitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    struct,
    to_csv,
    unix_date,
    when,
)

from pacehouse.functions.dates import month_start
from pacehouse.functions.measures import has_id, is_run
from pacehouse.operators.joins import union_by_name
from pacehouse.operators.reuse import materialized_briefly
from pacehouse.operators.upsert import get_latest_per_key
from pacehouse.reports.running import format_summary
from pacehouse.schema import (
    ACTIVITY_SCHEMA,
    BIGINT,
    FEED_ORDER,
    INPUT_SCHEMAS,
    INT,
    make_schema,
)
from pacehouse.session import create_small_dataframe
from pacehouse.streaming.extremes import (
    EVENT_COLUMNS,
    FEED_ORDER_DIGITS,
    sortable_feed_order,
)
from pacehouse.streaming.job import UpdateStreamJob
from pacehouse.warehouse import Batch, Warehouse

# The run measures that the summary needs, plus the number of rows with those values.
_MEASURES = [
    "distance",
    "moving_time",
    "total_elevation_gain",
    "athlete_count",
    "kudos_count",
]
_RUN_SCHEMA = make_schema(
    month=INT,
    **{name: ACTIVITY_SCHEMA[name].dataType for name in _MEASURES},
    rows=BIGINT,
)
# Sums use exact numeric types so that retracting a row leaves no rounding error. A double that would
# overflow them is scaled to a larger power-of-two unit, and each unit is summed separately.
_UNITS = {
    f"{name}_unit": f"if(abs({column}) < 1e12, 1D, pow(2, floor(log2(abs({column}))) - 38))"
    for name, column in (("metres", "distance"), ("seconds", "moving_time"))
}
_SUM_EXPRESSIONS = {
    "metres": "cast(distance / metres_unit AS decimal(23,10))",
    "seconds": "cast(moving_time / seconds_unit AS decimal(23,10))",
    "climb": "total_elevation_gain",
    "people": "athlete_count",
    "kudos": "kudos_count",
    "kudos_squares": "bigint(kudos_count) * kudos_count",
}
_SUMS_KEY = ["activity_month", *_UNITS]


class LiveProduction(UpdateStreamJob):
    """Upserts each activity's latest message into production, one overlay per micro-batch."""

    name = "live_production"
    reads = "activity_feed"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        self.quarantine = warehouse.quarantine("messages")
        self.quarantine.create(INPUT_SCHEMAS[self.reads], keys=["message_id"])
        self.last_table = warehouse.production

    def transform(self, stream: DataFrame) -> DataFrame:
        # Key messages without an activity id by message_id so that they all reach quarantine.
        keyed_df = stream.withColumn("stray", when(~has_id(), col("message_id")))
        return get_latest_per_key(keyed_df, ["id", "stray"], FEED_ORDER).drop("stray")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with materialized_briefly(batch_df) as latest_df:
            self.quarantine.put(latest_df.filter(~has_id()), batch)
            self.last_table.put(latest_df.filter(has_id()), batch)


class LiveMonthlySummary(UpdateStreamJob):
    """Adds each activity's latest values to the monthly sums and retracts the rows they replace.

    The rows to retract come from the state. For each id, it holds one slot per distinct run that
    was in production at first start, and the latest message in the "feed" slot.
    """

    name = "live_monthly_summary"
    reads = "activity_feed"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        empty_sums = monthly_sums(
            create_small_dataframe(warehouse.spark, [], self.output.schema)
        )
        self.sums = warehouse.table("monthly_sums").create(empty_sums.schema)
        self.last_table = warehouse.table(self.name).create(
            summary_from_sums(empty_sums).schema
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        run_csv = to_csv(struct(unix_date(month_start("start_date")), *_MEASURES))
        key = col("id").alias("key")

        def build_seed_events(production_df: DataFrame) -> DataFrame:
            run_counts = (
                production_df.filter(is_run())
                .groupBy(key, run_csv.alias("slot"))
                .count()
            )
            return run_counts.selectExpr("key", "slot", "string(count) AS value")

        value = concat_ws(
            "", sortable_feed_order(), when(is_run(), concat(run_csv, lit(",1")))
        )
        events = (
            stream.filter(has_id()).select(key, lit("feed"), value).toDF(*EVENT_COLUMNS)
        )
        csv_runs_expr = f"""if(
            map_contains_key(slots, 'feed'),
            array_remove(array(substr(slots.feed.greatest, {FEED_ORDER_DIGITS + 1})), ''),
            transform(map_entries(slots), it -> it.key || ',' || it.value.least))"""
        runs_expr = f"inline(transform({csv_runs_expr}, written -> from_csv(written, '{_RUN_SCHEMA.toDDL()}')))"
        return self.remembering(events, build_seed_events).selectExpr("sign", runs_expr)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with materialized_briefly(monthly_sums(batch_df)) as deltas:
            agg_exprs = (
                F.sum(name).alias(name) for name in deltas.drop(*_SUMS_KEY).columns
            )
            sums = (
                union_by_name(self.sums.read(), deltas)
                .groupBy(*_SUMS_KEY)
                .agg(*agg_exprs)
            )
            self.sums.replace(sums.filter("runs > 0"), batch)
        self.last_table.replace(summary_from_sums(self.sums.read()), batch)


def monthly_sums(runs: DataFrame) -> DataFrame:
    """Compute the signed sum and non-null count of each measure, grouped by month and units."""
    agg_exprs = ["sum(sign * rows) AS runs"]
    for name, expr in _SUM_EXPRESSIONS.items():
        agg_exprs.append(
            f"sum(({expr}) * cast(sign * rows AS decimal(14,0))) AS {name}_sum"
        )
        agg_exprs.append(f"sum(if(({expr}) IS NULL, 0, sign * rows)) AS {name}_values")
    key_exprs = {"activity_month": "date_from_unix_date(month)", **_UNITS}
    keyed_df = runs.withColumns(
        {name: F.expr(key_expr) for name, key_expr in key_exprs.items()}
    )
    return keyed_df.groupBy(*key_exprs).agg(*map(F.expr, agg_exprs))


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """Build the summary from `monthly_sums`. A sum is null if all its values were retracted."""
    agg_exprs = []
    for name in _SUM_EXPRESSIONS:
        rescaled_sum = (
            f"{name}_sum * {name}_unit" if f"{name}_unit" in _UNITS else f"{name}_sum"
        )
        agg_exprs.append(f"sum(if({name}_values > 0, {rescaled_sum}, NULL)) AS {name}")
        agg_exprs.append(f"sum({name}_values) AS {name}_count")
    monthly_df = sums.groupBy("activity_month").agg(*map(F.expr, agg_exprs))
    variance_numerator = (
        "kudos_count * kudos_squares - cast(kudos AS decimal(19,0)) * bigint(kudos)"
    )
    derived_exprs = {
        "people": "bigint(people)",
        "people_mean": "try_divide(bigint(people), people_count)",
        "kudos_mean": "try_divide(bigint(kudos), kudos_count)",
        "kudos_std": f"sqrt(try_divide(double({variance_numerator}), kudos_count * (kudos_count - 1D)))",
    }
    totals = monthly_df.withColumns(
        {name: F.expr(expr) for name, expr in derived_exprs.items()}
    )
    return format_summary(totals, "activity_month")


def stream_upsert_production(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert feed messages into production, and return the stored table.

    An activity's latest message replaces all its rows. Messages without an id are quarantined.
    """
    return LiveProduction(Warehouse(spark, sf_dir, root)).catch_up()


def stream_monthly_summary(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Update the monthly running summary from the feed, and return the stored table.

    If an edit changes an activity's month or sport, it is retracted from its previous month.
    """
    return LiveMonthlySummary(Warehouse(spark, sf_dir, root)).catch_up()
