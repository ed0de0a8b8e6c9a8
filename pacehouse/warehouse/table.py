"""Read and write operations for versioned tables.

Data directories are immutable and never deleted. A new version references unchanged directories
instead of copying them, so the cost of a write is proportional to the rows it touches.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

from pacehouse.files import Folder
from pacehouse.operators.joins import lookup
from pacehouse.operators.upsert import get_latest_per_key
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse.versions import (
    Batch,
    PublishConflict,
    Version,
    VersionLog,
    parse_partition_value,
)

# Partition column for tables partitioned by batch.
BATCH = "batch"
# Number of overlays or appended directories that triggers compaction.
MAX_PIECES = 32

_OVERLAY = "overlay"


def stored_partition(column: str) -> Column:
    """Extract each row's partition value from its file path. Only valid on a direct table scan."""
    return substring_index(
        substring_index(input_file_name(), f"/{column}=", -1), "/", 1
    )


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid writing one file per task per partition.

    Small partitions get a single file, and large ones are split across as many tasks as needed.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


class VersionedTable(VersionLog):
    """A Parquet table in which every change creates a new, numbered version.

    A write tagged with a ``batch`` is skipped if that batch is already published. Partition
    columns only appear in directory names: they are not part of the schema, and their values must
    be plain text that needs no escaping in a path.
    """

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the latest. Later writes do not affect it."""
        return self.rows_of(
            self.version(self.latest().number if number is None else number)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of the latest version without listing other directories."""
        version = self.latest()
        return self.scan(version.split(partitions)[0], version.schema)

    def rows_of(self, version: Version) -> DataFrame:
        """Read a published or draft version with its overlays applied."""
        rows = self.scan(version.folders, version.schema)
        if not version.overlays:
            return rows
        updates = self.scan(version.overlays, version.schema)
        unchanged = lookup(
            rows, updates.select(*version.keys), version.keys, "left_anti"
        )
        if len(version.overlays) > 1:
            versioned = updates.withColumn(
                _OVERLAY, stored_partition(_OVERLAY).cast("bigint")
            )
            updates = get_latest_per_key(versioned, version.keys, [_OVERLAY]).drop(
                _OVERLAY
            )
        return unchanged.unionByName(updates)

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data directories, or return an empty DataFrame if there are none."""
        return (
            self._load(folders, schema)
            if folders
            else create_small_dataframe(self.spark, [], schema)
        )

    def write(
        self, rows: DataFrame, *partition_by: str, label: str | None = None
    ) -> list[str]:
        """Write rows to new directories, invisible to readers until a version references them.

        A ``label`` of the form column=value writes all rows to that static partition.
        """
        target = f"{self.path}/data/{uuid.uuid4().hex}" + (f"/{label}" if label else "")
        self._save(rows.write.partitionBy(*partition_by), target)
        output, subpaths = Folder(self.spark, target), [""]
        for _ in partition_by:
            subpaths = [
                f"{path}/{child}" for path in subpaths for child in output.names(path)
            ]
        return [target + path for path in subpaths]

    def write_in_layout(self, base: Version, rows: DataFrame) -> list[str]:
        """Write rows in the table's layout. Fails if their partition cannot be derived."""
        if base.partitioned_by:
            raise ValueError(
                f"{self.path} is changed one {base.partitioned_by} at a time"
            )
        return self.write(rows)

    def create(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        partitioned_by: str | None = None,
    ) -> Self:
        """Create an empty table if it does not exist."""
        return self.create_from(
            Version(keys=list(keys)).shaped_like(schema, partitioned_by)
        )

    def create_from(self, source_version: Version) -> Self:
        """Create the table as a shallow clone of another table's version, if it does not exist."""
        if not self.exists():
            self.publish(
                replace(source_version, number=-1, applied={}).followed_by("initial")
            )
        return self

    def copy_in(self) -> Self:
        """Initialize the table from a copy of its initial files so it does not depend on them."""
        if not self.exists():
            self.publish(replace(self.latest(), folders=self._copied(self.latest())))
        return self

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partition_by: str | None = None,
    ) -> Self:
        """Overwrite the table with ``rows``, creating it if it does not exist."""
        partition_cols = [partition_by] if partition_by else []
        base = self.latest().shaped_like(
            rows.drop(*partition_cols).schema, partition_by
        )
        if not base.has_applied(batch):
            folders = self.write(rows, *partition_cols)
            self.publish(
                base.followed_by("replace", batch, folders=folders, overlays=[])
            )
        return self

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        batch: Batch | None = None,
        drop: Collection[str] = (),
    ) -> Self:
        """Atomically overwrite the partitions present in ``rows`` and remove those in ``drop``."""
        base = self.latest().shaped_like(rows.drop(column).schema, column)
        if not base.has_applied(batch):
            written = self.write(rows, column)
            _, retained = base.split(
                {*drop, *(parse_partition_value(folder, column) for folder in written)}
            )
            self.publish(base.followed_by("replace", batch, folders=retained + written))
        return self

    def append_to_partitions(self, rows: DataFrame, column: str, batch: Batch) -> None:
        """Append rows to their partitions, compacting fragmented partitions in the same write."""
        base = self.latest().shaped_like(rows.drop(column).schema, column)
        if not base.has_applied(batch):
            counts = Counter(
                parse_partition_value(folder, column) for folder in base.folders
            )
            to_compact, retained = base.split(
                {name for name in counts if counts[name] >= MAX_PIECES}
            )
            existing = self.scan(to_compact, base.schema).withColumn(
                column, stored_partition(column)
            )
            written = self.write(
                rebalance_for_write(existing.unionByName(rows), column), column
            )
            self.publish(base.followed_by("append", batch, folders=retained + written))

    def replace_batch(self, rows: DataFrame, batch: Batch) -> Self:
        """Write a batch to its own partition, overwriting the output of its earlier attempts."""
        written = self.write(rows, label=f"{BATCH}={batch.name}")
        base = self.latest().shaped_like(rows.schema, BATCH)
        self.publish(
            base.followed_by("replace", folders=base.split({batch.name})[1] + written)
        )
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows without rewriting existing data, and return the appended rows as stored.

        Appends are independent of each other, so multiple writers can append concurrently.
        """
        if self.latest().number < 0:
            with suppress(PublishConflict):
                self.create(rows.schema)
        base = self.latest()
        added = (
            []
            if base.has_applied(batch)
            else self.write_in_layout(base, rows.to(base.schema))
        )
        while not (base := self.latest()).has_applied(batch):
            with suppress(PublishConflict):
                self.publish(
                    base.followed_by("append", batch, folders=base.folders + added)
                )
                return self.scan(added, base.schema)
        return self.scan([], base.schema)

    def put(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Upsert one row per key, writing only the incoming rows.

        This merge-on-read upsert is cheap enough for every streaming micro-batch: the rows are
        written as an overlay, which readers apply until it is compacted.
        """
        if not self.has_applied(batch):
            self.compact_if_scattered()
            base = self.latest()
            written = self.write(
                rows.to(base.schema), label=f"{_OVERLAY}={base.number + 1}"
            )
            self.publish(
                base.followed_by("put", batch, overlays=base.overlays + written)
            )

    def compact_if_scattered(self) -> None:
        """Compact overlays and appended directories once there are enough to slow down reads."""
        version = self.latest()
        fragments = version.overlays + (
            [] if version.partitioned_by else version.folders
        )
        if len(fragments) >= MAX_PIECES:
            self.compact()

    def compact(self) -> None:
        """Compact the whole table, sorting it to speed up filters on the last key column."""
        base = self.latest()
        rows = self.rows_of(base)
        folders = self.write_in_layout(
            base, rows.orderBy(base.keys[::-1]) if base.keys else rows
        )
        self.publish(base.followed_by("compact", folders=folders, overlays=[]))

    def compact_overlays(self) -> None:
        """Compact all overlays into one without rewriting the base data."""
        base = self.latest()
        updates = self.rows_of(replace(base, folders=[]))
        overlays = self.write(updates, label=f"{_OVERLAY}={base.number + 1}")
        self.publish(base.followed_by("compact", overlays=overlays))

    def drop(self) -> None:
        """Logically delete all rows. Data files are retained for in-flight readers."""
        self.publish(self.latest().followed_by("drop", folders=[], overlays=[]))

    def _copied(self, base: Version) -> list[str]:
        return self.write(self.rows_of(base))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)
