"""Stateful min/max aggregation that emits retractions for incrementally maintained totals.

A streaming aggregate only emits a key's new value. Looking up the old value in a stored table would
scan the full history in every micro-batch; this operator reads only the state of the incoming keys.
"""

import json

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, pmod, xxhash64

from pacehouse.functions.dates import epoch_micros

# Keys are hashed into shared state rows because Python is called once per row. The row count cannot
# change after a stream's first start, so it is sized for the initial key count, with headroom.
KEYS_PER_STATE_ROW = 256
MIN_STATE_ROWS = 512

EVENT_COLUMNS = ("key", "slot", "value")
# Return slots from Python as a map. Parsing JSON for each key costs more than the aggregation.
_CHANGES_SCHEMA = "key string, sign bigint, slots map<string, array<string>>"

_DIGITS = 16
FEED_ORDER_DIGITS = 2 * _DIGITS


def to_sortable_string(number: Column) -> Column:
    """Encode a bigint as a fixed-width hex string that preserves sort order."""
    return lpad(F.hex(number.bitwiseXOR(lit(-(2**63)))), _DIGITS, "0")


def sortable_feed_order() -> Column:
    """Build a sort key of `FEED_ORDER_DIGITS` characters from the receive time and message id."""
    return concat(
        to_sortable_string(epoch_micros(col("received_at"))),
        to_sortable_string(col("message_id")),
    )


def track_min_max_changes(events: DataFrame, expected_keys: int) -> DataFrame:
    """Track the minimum and maximum ``value`` per ``key`` and ``slot``, all string columns.

    For each key that a micro-batch changes, emit the previous ``slots``, if any, with ``sign`` -1
    and the current ``slots`` with ``sign`` 1. ``slots`` maps each slot to its ``least`` and
    ``greatest`` value. Events may be duplicated or out of order. Only the key may be null.
    ``expected_keys`` must not change across restarts of a stream.
    """

    # Both functions are nested so that they are pickled by value for the executors.
    def pre_aggregate(batches):
        """Aggregate before the shuffle so that a hot key does not send all its events to one task."""
        for batch in batches:
            grouped = pa.table(batch).group_by(["key", "slot"], use_threads=False)
            min_max = grouped.aggregate([("value", "min"), ("value", "max")])
            yield from min_max.select(
                ["key", "slot", "value_min", "value_max"]
            ).to_batches()

    def update_state(_, pdf_iter, state):
        current = json.loads(state.get[0]) if state.exists else {}
        previous = {}
        for pdf in pdf_iter:
            columns = (
                pdf[name].tolist() for name in ("key", "slot", "value_min", "value_max")
            )
            for key, slot, min_value, max_value in zip(*columns, strict=True):
                slots = current.setdefault(key, {})
                if key not in previous:
                    previous[key] = dict(slots)
                bounds = slots.get(slot, [min_value, max_value])
                slots[slot] = [min(bounds[0], min_value), max(bounds[1], max_value)]
        changes = [
            (key, sign, slots)
            for key, old_slots in previous.items()
            if old_slots != current[key]
            for sign, slots in ((-1, old_slots), (1, current[key]))
            if slots
        ]
        if changes:
            state.update((json.dumps(current),))
            yield pd.DataFrame(changes, columns=["key", "sign", "slots"])

    # The prefix distinguishes empty keys from null keys. Slots are map keys, so they cannot be null.
    encoded_df = events.selectExpr(
        "coalesce('=' || key, '') AS key", "coalesce(slot, 'null') AS slot", "value"
    )
    state_bucket = pmod(
        xxhash64("key"), lit(max(MIN_STATE_ROWS, expected_keys // KEYS_PER_STATE_ROW))
    )
    return (
        encoded_df.mapInArrow(
            pre_aggregate, "key string, slot string, value_min string, value_max string"
        )
        .withColumn("row", state_bucket)
        .groupBy("row")
        .applyInPandasWithState(
            update_state, _CHANGES_SCHEMA, "held string", "update", "NoTimeout"
        )
        .selectExpr(
            "if(key = '', NULL, substr(key, 2)) AS key",
            "sign",
            """transform_values(
                slots, (slot, ends) -> struct(ends[0] AS least, ends[1] AS greatest)) AS slots""",
        )
    )
