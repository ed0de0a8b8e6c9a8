"""Per-account usage metrics for the source API's rate limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from pacehouse.functions.dates import seconds_between
from pacehouse.streaming.job import UpdateStreamJob
from pacehouse.warehouse import Warehouse

REQUEST_LIMIT = 100
LIMIT_WINDOW = "15 minutes"
WINDOW_SLIDE = "5 minutes"
SESSION_GAP_SECONDS = 600


class RequestRate(UpdateStreamJob):
    """Counts each athlete's requests in sliding windows."""

    name = "request_rate"
    reads = "api_pages"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        keys = ["athlete_id", "window_start"]
        self.last_table = warehouse.table(self.name).create(self.output.schema, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        window = F.window("fetched_at", LIMIT_WINDOW, WINDOW_SLIDE)
        return (
            stream.select("athlete_id", window.start.alias("window_start"))
            .groupBy("athlete_id", "window_start")
            .agg(count("*").alias("request_count"))
            .withColumn("over_limit", col("request_count") > REQUEST_LIMIT)
        )


class RequestBursts(UpdateStreamJob):
    """Sessionizes each athlete's requests into bursts separated by inactivity gaps.

    The stream aggregates requests in tumbling windows (slots) as long as the session gap, so a
    slot's requests always belong to one burst. Bursts are built by merging consecutive slots. A late
    request updates one slot, which may merge two bursts. The number of slots per athlete is bounded
    by elapsed time, regardless of request volume. Spark's session windows would require a
    watermark, which drops late requests.
    """

    name = "request_bursts"
    reads = "api_pages"

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        super().__init__(warehouse, stream)
        keys = ["athlete_id", "slot"]
        self.last_table = warehouse.table("request_slots").create(
            self.output.schema, keys
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slot_start = F.window("fetched_at", f"{SESSION_GAP_SECONDS} seconds").start
        return (
            stream.withColumn("slot", slot_start)
            .groupBy("athlete_id", "slot")
            .agg(
                F.min("fetched_at").alias("first_request"),
                F.max("fetched_at").alias("last_request"),
                count("*").alias("request_count"),
                F.min("page").alias("first_page"),
                F.max("page").alias("last_page"),
            )
        )

    def result(self) -> DataFrame:
        athlete_window = Window.partitionBy("athlete_id").orderBy("slot")
        gap_seconds = seconds_between(
            lag("last_request").over(athlete_window), col("first_request")
        )
        return (
            self.last_table.read()
            .withColumn("after_pause", gap_seconds > SESSION_GAP_SECONDS)
            .withColumn("burst", count_if("after_pause").over(athlete_window))
            .groupBy("athlete_id", "burst")
            .agg(
                F.min("first_request").alias("burst_start"),
                F.max("last_request").alias("burst_end"),
                F.sum("request_count").alias("request_count"),
                F.min("first_page").alias("first_page"),
                F.max("last_page").alias("last_page"),
            )
            .drop("burst")
        )


def stream_request_rate(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Check each account against the 100-request limit in 15-minute windows sliding by 5 minutes."""
    return RequestRate(Warehouse(spark, sf_dir, root)).catch_up()


def stream_request_bursts(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each account's requests on gaps of over 10 minutes to show where time is spent."""
    return RequestBursts(Warehouse(spark, sf_dir, root)).catch_up()
