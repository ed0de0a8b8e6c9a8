"""The production table, upserted by id.

The table is bucketed by id, so a load shuffles only the incoming batch and streams existing rows
through the join. If it is partitioned by month instead, a load rewrites only months with deletes.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from pacehouse.files import Folder
from pacehouse.functions.dates import month_start
from pacehouse.operators.joins import lookup, union_by_name
from pacehouse.operators.reuse import materialized_briefly
from pacehouse.operators.upsert import get_replaced_rows, get_retained_rows
from pacehouse.parallel import run_concurrently
from pacehouse.warehouse.buckets import (
    bucket_label,
    buckets_of,
    read_bucketed,
    save_bucketed,
)
from pacehouse.warehouse.table import MAX_PIECES, VersionedTable, rebalance_for_write
from pacehouse.warehouse.versions import Batch, Version, parse_partition_value

logger = logging.getLogger(__name__)

MONTH = "month"
# Broadcast deleted ids up to this measured size to avoid shuffling the affected months.
MAX_BROADCAST_BYTES = 64 << 20

# Target bucket size. Small tables use smaller buckets for parallelism, down to the minimum size.
BUCKET_BYTES = 256 << 20
MIN_BUCKET_BYTES = 1 << 20
MAX_BUCKETS = 100_000
# Ids above this row count (at most MAX_HOT_IDS) stay unbucketed so joins can split the skewed keys.
BUSY_ID_ROWS = 1_000_000
MAX_HOT_IDS = 10_000

_BYTES_PER_ROW = 24
_STORED_BYTES_PER_ROW = 64

Transform = Callable[[DataFrame], DataFrame]


class AlreadyLoaded(RuntimeError):
    """Raised when different rows were already loaded under the same batch name."""


def make_bucketed_join(lookup_df: DataFrame, how: str) -> Transform:
    """Return a transform that joins with ``lookup_df`` (one row per id), preserving bucketing."""
    # Force a new shuffle so that the join can be split even if the input was just grouped by id.
    build_df = lookup_df.filter(isnotnull("id")).withColumn("id", concat("id", lit("")))
    return lambda rows: rows.join(build_df.hint("shuffle_hash"), "id", how)


def _make_anti_join(exclude_df: DataFrame) -> Transform:
    # Spark would push a native anti join below the bucket repartition, adding an extra shuffle.
    flag_matches = make_bucketed_join(
        exclude_df.select("id").distinct().withColumn("_found", lit(True)), "left"
    )
    return lambda rows: flag_matches(rows).filter(isnull("_found")).drop("_found")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class ProductionTable(VersionedTable):
    """A versioned table of activities."""

    def keep_by_month(self) -> None:
        """Partition the table by month, if it is not already."""
        base = self.latest()
        if base.partitioned_by != MONTH:
            partitioned = replace(base, partitioned_by=MONTH)
            folders = self.write_in_layout(partitioned, self.rows_of(base))
            self.publish(
                partitioned.followed_by("lay out", folders=folders, overlays=[])
            )

    def load(self, incoming: DataFrame, batch: Batch | None = None) -> None:
        """Atomically upsert by deleting rows with matching ids and inserting all incoming rows.

        Reloading a batch is a no-op. A later attempt of a loaded batch raises `AlreadyLoaded`, as
        rows missing from that attempt and rows with a null id are indistinguishable from older data.
        """
        if self.has_applied(batch):
            logger.info("%s is loaded already", batch.name)
        elif batch and self.has_applied(Batch(batch.name)):
            rollback_to = self.before(Batch(batch.name)).number
            raise AlreadyLoaded(
                f"to load {batch.name} anew, roll back to version {rollback_to}"
            )
        else:
            self.publish(self.prepare_load(incoming, batch))

    def prepare_load(
        self,
        incoming: DataFrame,
        batch: Batch | None = None,
        base: Version | None = None,
    ) -> Version:
        """Write the data files for a load and return the unpublished draft version.

        ``base`` defaults to the latest version. Columns missing from its files are read as null.
        """
        base = base or self.latest()
        incoming = incoming.to(base.schema)
        if not base.overlays and incoming.isEmpty():
            return base.followed_by("load", batch)
        if base.partitioned_by == MONTH:
            write_retained = partial(self.write_surviving_months, base, incoming)
            write_incoming = partial(self.write_in_layout, base, incoming)
            folders = list(
                chain(*run_concurrently(self.spark, write_retained, write_incoming))
            )
        else:
            folders = self.write_by_id(base, _make_anti_join(incoming), incoming)
        return base.followed_by("load", batch, folders=folders, overlays=[])

    def rows_with_ids(self, base: Version, ids: DataFrame) -> DataFrame:
        """Return the rows matching the given ids, without shuffling bucketed data."""
        buckets = max(map(buckets_of, base.folders), default=0)
        dfs = (
            chain(*self._settled_and_loose(base, buckets))
            if buckets
            else [self.rows_of(base)]
        )
        return union_by_name(
            *map(make_bucketed_join(ids.select("id").distinct(), "left_semi"), dfs)
        )

    def write_by_id(
        self, base: Version, transform: Transform, inserts: DataFrame, *by: str
    ) -> list[str]:
        """Write the transformed rows of ``base`` together with ``inserts``, bucketed by id.

        ``transform`` should preserve bucketing (see `make_bucketed_join`). Only unbucketed rows are
        shuffled, once. The whole table is rebucketed when it needs four times as many buckets.
        """
        buckets = self._bucket_count(base, inserts)
        bucketed, unbucketed = self._settled_and_loose(base, buckets)
        hot_ids = _find_hot_ids(
            union_by_name(*(df.select("id") for df in (inserts, *unbucketed)))
        )
        is_hot = coalesce(col("id").isin(hot_ids - {None}), lit(False))
        is_hot = is_hot | (isnull("id") & lit(None in hot_ids))
        num_partitions = (
            buckets if transform is _identity else self._join_partitions(buckets)
        )
        repartitioned = (
            df.filter(~is_hot).repartition(num_partitions, "id") for df in unbucketed
        )
        bucketed_inserts = inserts.filter(~is_hot).repartition(buckets, "id")
        rows = union_by_name(
            *map(transform, chain(bucketed, repartitioned)), bucketed_inserts
        )
        folders = self.write(rows, *by, label=bucket_label(buckets))
        if hot_ids:
            hot_dfs = (transform(df.filter(is_hot)) for df in unbucketed)
            folders += self.write(union_by_name(*hot_dfs, inserts.filter(is_hot)), *by)
        return folders

    def write_surviving_months(self, base: Version, incoming: DataFrame) -> list[str]:
        """Remove incoming ids from ``base`` and return the reused or rewritten directories."""
        if not base.overlays:
            return self._months_without(base, incoming)
        overlay_df = self.rows_of(replace(base, folders=[]))
        folders = self._months_without(
            base, incoming.select("id").union(overlay_df.select("id"))
        )
        return folders + self.write_in_layout(
            base, get_retained_rows(overlay_df, incoming)
        )

    def write_in_layout(
        self, base: Version, rows: DataFrame, *partition_by: str
    ) -> list[str]:
        """Write activities using the table's partitioning, without publishing them."""
        if base.partitioned_by == MONTH:
            rows = _with_month(rows)
            partition_by = (*partition_by, MONTH)
        return self.write(rebalance_for_write(rows, *partition_by), *partition_by)

    def compact_if_scattered(self) -> None:
        """Compact overlays if there are too many. The next load merges them into the base data."""
        if len(self.latest().overlays) >= MAX_PIECES:
            self.compact_overlays()

    def _settled_and_loose(
        self, base: Version, buckets: int
    ) -> tuple[list[DataFrame], ...]:
        """Return one DataFrame per directory with this bucket count, and the remaining rows."""
        matching = [folder for folder in base.folders if buckets_of(folder) == buckets]
        bucketed = [
            read_bucketed(self.spark, folder, base.schema, "id") for folder in matching
        ]
        if base.overlays:
            bucketed = list(
                map(_make_anti_join(self.scan(base.overlays, base.schema)), bucketed)
            )
        remaining = replace(
            base, folders=[path for path in base.folders if path not in matching]
        )
        return bucketed, (
            [self.rows_of(remaining)] if remaining.folders or remaining.overlays else []
        )

    def _bucket_count(self, base: Version, inserts: DataFrame) -> int:
        size = sum(
            Folder(self.spark, folder).size() for folder in base.folders + base.overlays
        )
        size = size or inserts.count() * _STORED_BYTES_PER_ROW
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, size // MIN_BUCKET_BYTES
        )
        target_buckets = min(max(size // BUCKET_BYTES, parallelism, 2), MAX_BUCKETS)
        current_buckets = max(map(buckets_of, base.folders), default=0)
        return (
            current_buckets if 4 * current_buckets > target_buckets else target_buckets
        )

    def _join_partitions(self, buckets: int) -> int:
        """Return a partition count that lets a join and a bucketed write share one shuffle.

        The join needs at least the session's shuffle partition count, and a multiple of the bucket
        count makes each task write one file. Each task holds its join keys as well as its rows, so
        it is limited to half a bucket.
        """
        initial = self.spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )
        min_partitions = int(
            initial or self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return buckets * max(math.ceil(min_partitions / buckets), 2)

    def _copied(self, base: Version) -> list[str]:
        return self.write_by_id(base, _identity, self.scan([], base.schema))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        if buckets_of(path):
            save_bucketed(self.spark, writer, path, "id")
        else:
            writer.parquet(path)

    def _months_without(self, base: Version, incoming: DataFrame) -> list[str]:
        """Rewrite the month partitions that contain incoming ids and reuse the others.

        Affected months are looked up by id rather than by incoming date, since an update may move
        an activity to a different month. Only one size per month is collected to the driver.
        """
        if not base.folders:
            return []
        replaced = _with_month(
            get_replaced_rows(self.scan(base.folders, base.schema), incoming)
        )
        with materialized_briefly(replaced.select(MONTH, "id").distinct()) as deleted:
            # Insert-only months gain a directory per load, so compact them once they hit the limit.
            folder_counts = Counter(
                parse_partition_value(folder, MONTH) for folder in base.folders
            )
            sizes = {
                month: 0
                for month, count in folder_counts.items()
                if count >= MAX_PIECES
            }
            size_expr = F.sum(octet_length("id") + _BYTES_PER_ROW)
            sizes.update(deleted.groupBy(MONTH).agg(size_expr).collect())
            rewrites = (
                partial(self._rewrite, base, months, deleted)
                for months in _group_months_for_broadcast(sizes)
            )
            return list(
                chain(base.split(sizes)[1], *run_concurrently(self.spark, *rewrites))
            )

    def _rewrite(
        self, base: Version, months: Mapping[str, int], deleted: DataFrame
    ) -> list[str]:
        """Rewrite the given months without the deleted ids.

        No rebalance is needed: multi-month groups are not shuffled, so months are never mixed.
        """
        ids = deleted.filter(col(MONTH).isin(*months)).select("id")
        if sum(months.values()) <= MAX_BROADCAST_BYTES:
            ids = broadcast(ids)
        rows = self.scan(base.split(months)[0], base.schema)
        return self.write(_with_month(lookup(rows, ids, ["id"], "left_anti")), MONTH)


def _find_hot_ids(rows: DataFrame) -> set[str | None]:
    hot_ids = rows.groupBy("id").count().filter(col("count") > BUSY_ID_ROWS)
    return {
        row.id for row in hot_ids.orderBy(desc("count")).limit(MAX_HOT_IDS).collect()
    }


def _with_month(activities: DataFrame) -> DataFrame:
    partition_value = coalesce(month_start("start_date").cast("string"), lit("undated"))
    return activities.withColumn(MONTH, partition_value)


def _group_months_for_broadcast(sizes: Mapping[str, int]) -> list[dict[str, int]]:
    """Group months whose deleted ids fit in one broadcast. Oversized months get their own group."""
    groups = []
    for month, size in sorted(sizes.items()):
        if not groups or sum(groups[-1].values()) + size > MAX_BROADCAST_BYTES:
            groups.append({})
        groups[-1][month] = size
    return groups
