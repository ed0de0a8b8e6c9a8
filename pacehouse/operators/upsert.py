"""Delete-then-insert upserts on DataFrames. Null keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, isnotnull, max_by, struct

from pacehouse.operators.joins import lookup, semi_join, anti_join


def get_replaced_rows(
    current: DataFrame, incoming: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the current rows that upserting ``incoming`` would delete."""
    return semi_join(current, incoming.filter(isnotnull(key)), [key])


def get_retained_rows(
    current: DataFrame, incoming: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the current rows that upserting ``incoming`` would leave unchanged."""
    return anti_join(current, incoming.filter(isnotnull(key)), [key])


def get_new_rows(incoming: DataFrame, current: DataFrame, key: str = "id") -> DataFrame:
    """Return the incoming rows whose key does not exist in ``current``.

    The large side is first filtered to the incoming keys, so a small batch never shuffles it.
    """
    return anti_join(
        incoming, get_replaced_rows(current.select(key), incoming, key), [key]
    )


def upsert(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Return the retained rows plus all incoming rows, including duplicates."""
    return get_retained_rows(current, incoming, key).unionByName(incoming)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_by`` value.

    Uses an aggregate instead of a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def with_replacing_batch(
    rows: DataFrame, batches: DataFrame, key: str = "id"
) -> DataFrame:
    """Resolve a sequence of upserts with a single join.

    In both inputs, ``added_by`` is the number of the batch that inserts the row. Each row in
    ``rows`` gets ``replaced_by``: the next batch that contains its key, or null. The table after
    batch n consists of the rows with ``added_by <= n`` that no batch up to n replaces. The array
    collected per key is bounded by the number of batches.
    """
    keyed_rows = batches.filter(isnotnull(key))
    batches_by_key = keyed_rows.groupBy(key).agg(
        collect_set("added_by").alias("_loads")
    )
    later_batches = F.filter("_loads", lambda batch: batch > col("added_by"))
    joined = lookup(rows, batches_by_key, [key])
    return joined.withColumn("replaced_by", array_min(later_batches)).drop("_loads")
