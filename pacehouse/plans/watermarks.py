"""Per-athlete watermarks that track the progress of incremental extraction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pacehouse.functions.dates import timestamp_ntz_literal
from pacehouse.operators.joins import lookup, anti_join
from pacehouse.schema import WATERMARK_LOG_SCHEMA
from pacehouse.warehouse import Batch, VersionedTable

# The default watermark for athletes with no log entries, and the seed value for a new warehouse.
NEVER_EXTRACTED = "1900-01-01 00:00:00"
INITIAL_WATERMARK = "2016-01-01 00:00:00"


def get_current_watermarks(log: DataFrame) -> DataFrame:
    """Return the maximum logged watermark for each athlete."""
    return log.groupBy("athlete_id").agg(F.max("last_updated").alias("watermark"))


def get_watermarks_before(log: VersionedTable, batch: Batch) -> DataFrame:
    """Return the watermarks from before ``batch`` was applied, so reruns use the same values."""
    return get_current_watermarks(log.rows_of(log.before(batch)))


def derive_watermarks_from_production(
    production: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each athlete's latest loaded start time minus ``lookback`` to capture late uploads."""
    lookback_seconds = lit(lookback // timedelta(seconds=1))
    watermark = F.max("start_date") - lookback_seconds.cast("interval second")
    return production.groupBy("athlete_id").agg(watermark.alias("watermark"))


def coalesce_watermark(watermark: Column | str) -> Column:
    """Default a null watermark to ``NEVER_EXTRACTED`` so that all activities count as new."""
    return coalesce(watermark, timestamp_ntz_literal(NEVER_EXTRACTED))


def with_watermark(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add a non-null ``watermark`` column, looked up by athlete."""
    joined = lookup(df, watermarks, ["athlete_id"])
    return joined.withColumn("watermark", coalesce_watermark("watermark"))


def seed_watermarks(log: VersionedTable, athletes: DataFrame) -> None:
    """Append the initial watermark for each athlete not yet in the log."""
    new_athletes = anti_join(
        athletes.select("athlete_id").distinct(), log.read(), ["athlete_id"]
    )
    log.append(
        new_athletes.withColumn(
            "last_updated", timestamp_ntz_literal(INITIAL_WATERMARK)
        )
    )


def log_runs(log: VersionedTable, runs: DataFrame, batch: Batch) -> None:
    """Append each run's start time to the log, without duplicating entries on batch reruns."""
    entries = runs.select("athlete_id", col("run_at").alias("last_updated"))
    if log.has_applied(batch):
        new_folders = sorted(set(log.latest().folders) - set(log.before(batch).folders))
        entries = anti_join(
            entries, log.scan(new_folders, WATERMARK_LOG_SCHEMA), entries.columns
        )
        if entries.isEmpty():
            return
    log.append(entries, log.again(batch))
