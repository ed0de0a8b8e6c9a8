"""Base classes for streaming jobs: checkpointing, exactly-once output and access to results.

Late rows are never dropped, so no job sets a watermark. State is kept in RocksDB or in stored
tables, both of which can grow beyond available memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacehouse.files import CommitLog
from pacehouse.operators.joins import semi_join, union_by_name
from pacehouse.sources.inputs import stream_files, stream_input
from pacehouse.streaming.extremes import track_min_max_changes
from pacehouse.warehouse import Batch, VersionedTable, Warehouse

# State store defaults, applied unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


class StreamJob(ABC):
    """A streaming job that is checkpointed in the warehouse under its ``name``.

    By default it streams the files of the source table named in ``reads``. Pass a ``stream`` with
    the same columns to use another source, such as a message broker.
    """

    name: str
    reads: str

    def __init__(self, warehouse: Warehouse, stream: DataFrame | None = None):
        if stream is None:
            stream = stream_input(warehouse.spark, warehouse.source, self.reads)
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/streams/{self.name}"
        self.output = self.transform(stream)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without ``every``, process all available data and stop."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        with _temporary_conf_defaults(self.output.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process everything that has landed since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


class AppendStreamJob(StreamJob):
    """An append-only streaming job. Spark's file sink writes each row exactly once."""

    partition_by: tuple[str, ...] = ()

    def writer(self) -> DataStreamWriter:
        parquet_writer = self.output.writeStream.format("parquet").partitionBy(
            *self.partition_by
        )
        return parquet_writer.option("path", f"{self.folder}/rows")

    def stored(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.warehouse.spark.read.schema(self.output.schema).parquet(
            f"{self.folder}/rows"
        )

    def stored_as_stream(self) -> DataFrame:
        """Read the committed rows as a stream for a downstream job."""
        return stream_files(
            self.warehouse.spark, f"{self.folder}/rows", self.output.schema
        )


class UpdateStreamJob(StreamJob):
    """A streaming job that updates versioned tables, committing ``last_table`` last.

    Spark replays an interrupted micro-batch with the same batch id, and each table skips ids that
    it has already committed, so every row is applied exactly once.
    """

    last_table: VersionedTable

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Commit one micro-batch's changes. By default, upsert its rows by key."""
        self.last_table.put(batch_df, batch)

    def result(self) -> DataFrame:
        return self.last_table.read()

    def writer(self) -> DataStreamWriter:
        return self.output.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )

    def remembering(
        self, events: DataFrame, seed_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Apply `track_min_max_changes` to activity events.

        The state is sized from production's row count at first start. ``seed_fn`` converts
        production, as of the first start, to events that initialise the state. They are written
        once, and all arrive in the first micro-batch.
        """
        spark = self.warehouse.spark
        read_production = self.warehouse.activities
        size_log = CommitLog(spark, f"{self.folder}/size")
        if size_log.last_number() < 0:
            size_log.claim(0, read_production().count())
        if seed_fn:
            seed_table = self.warehouse.table(f"{self.name}_seeds")
            (folder,) = (
                seed_table.replace(seed_fn(read_production()), Batch("first start"))
                .latest()
                .folders
            )
            events = events.union(
                spark.readStream.schema(events.schema).parquet(folder)
            )
        return track_min_max_changes(events, size_log.read(0))

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(self.name, batch_id)
        if self.last_table.has_applied(batch):
            # Spark commits a micro-batch's state only as its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch)


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect a micro-batch's distinct dates. Their low cardinality keeps the result small."""
    return [day for (day,) in df.select(date_col).distinct().collect()]


def add_stored_totals(
    table: VersionedTable, deltas: DataFrame, dates: list[date]
) -> DataFrame:
    """Sum ``deltas`` by the table's keys and add the stored totals for those keys.

    The last key must be a date column. Only stored rows for the given ``dates`` are read.
    """
    keys = table.latest().keys
    filtered_df = table.read().filter(col(keys[-1]).isin(dates))
    stored_df = semi_join(filtered_df.select(*deltas.columns), deltas, keys)
    agg_exprs = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    return union_by_name(stored_df, deltas).groupBy(*keys).agg(*agg_exprs)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
