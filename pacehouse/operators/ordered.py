"""Skew-tolerant running aggregates.

A window partitioned by a key sorts all of that key's rows in one task. This module splits hot keys
into blocks that separate tasks can sort.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacehouse.operators.joins import lookup, union_by_name

Combine = Callable[[str], Column]

TARGET_BLOCK_ROWS = 5_000
# Caps the broadcast size. Past the cap, a block holds about 1 / MAX_BLOCK_BOUNDARIES of all rows.
MAX_BLOCK_BOUNDARIES = 100_000


def with_balanced_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    busy_rows: int = TARGET_BLOCK_ROWS,
) -> DataFrame:
    """Add a ``block`` column that splits each key into ranges of about ``busy_rows`` rows.

    Blocks follow ``order_by`` and stay balanced even when rows cluster in time. Their boundaries
    are a bounded, hash-based sample of the rows. Keys with no boundary get a null block.
    """
    sort_key = struct(*order_by)
    row_hash = xxhash64(*keys, *order_by)
    sampled = (
        rows.filter(pmod(row_hash, lit(busy_rows)) == 0)
        .select(*keys, *order_by)
        .distinct()
    )
    boundaries = sampled.orderBy(row_hash).limit(MAX_BLOCK_BOUNDARIES).groupBy(*keys)
    boundaries = boundaries.agg(sort_array(collect_list(sort_key)).alias("_cuts"))

    def binary_search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get("_cuts", next_index - 1) <= sort_key, next_index).otherwise(
            index
        )

    strides = lit(
        [1 << power for power in reversed(range(MAX_BLOCK_BOUNDARIES.bit_length()))]
    )
    block = when(isnotnull("_cuts"), aggregate(strides, lit(0), binary_search_step))
    return (
        lookup(rows, broadcast(boundaries), keys)
        .withColumn("block", block)
        .drop("_cuts")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: tuple[Combine, Column],
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key (null for a key's first row).

    ``order_by`` must be unique within a key. The ``block`` column must be non-decreasing in that
    order, or null for the whole key. Each aggregate is ``name=(agg_func, value)`` with ``F.sum``,
    ``F.min`` or ``F.max``. To get the previous row, take the max of a struct that starts with
    ``order_by``.

    Block totals are aggregated map-side. A window over those totals gives each block's carry-over
    from the preceding blocks, which is prepended to the block's window as one extra row.
    """
    value_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("_own", *order_by)
        .rowsBetween(*preceding_frame)
    )

    input_rows = rows.withColumns({**value_exprs, "_own": lit(True)})
    carry_over_rows = (
        input_rows.filter(isnotnull("block"))
        .groupBy(*keys, "block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(block_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_own", lit(False))
    )
    return (
        union_by_name(input_rows, carry_over_rows)
        .withColumns({name: expr.over(row_window) for name, expr in agg_exprs.items()})
        .filter("_own")
        .drop("_own")
    )
