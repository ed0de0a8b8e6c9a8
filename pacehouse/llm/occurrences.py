"""Count hashes extracted from texts and find the first occurrence of each.

A text produces a hash every few words, and most hashes occur only once. They are therefore packed
for the shuffle into one row per text chunk and hash bucket, and only the results are returned to
Spark as individual rows. Each chunk pre-aggregates its own counts, so frequent hashes do not cause
skew. All columns must be integers.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches

RowExtractor = Callable[[Batches], Batches]

# Bytes of text packed per chunk, and the approximate maximum whose hashes go into one bucket.
BUCKET_BYTES = 1 << 22


def find_duplicate_hash_rows(
    texts: DataFrame, find: RowExtractor, row_schema: str, by: str
) -> DataFrame:
    """Return the rows extracted by ``find`` whose hash in column ``by`` occurs more than once.

    For each hash, the first row in sort order has the total ``occurrences`` and the others have 0.
    """
    return _count_occurrences(texts, find, row_schema, by, without=1)


def find_first_occurrences(
    texts: DataFrame, find: RowExtractor, row_schema: str, by: str
) -> DataFrame:
    """Extract rows with ``find`` and return the first in sort order per hash in column ``by``."""
    return _count_occurrences(texts, find, row_schema, by, without=0).drop(
        "occurrences"
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_occurrences(
    texts: DataFrame, find: RowExtractor, row_schema: str, by: str, without: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(total_bytes // BUCKET_BYTES, 4 * shuffle_partitions(texts))
    schema = StructType.fromDDL(f"{row_schema}, occurrences bigint")
    packed_schema = ", ".join(
        f"{name} binary, {name}_nulls binary" for name in schema.names
    )
    fields = list(to_arrow_schema(schema))

    def count_bucket(packed: pa.Table) -> pa.Table:
        columns = {field.name: _unpack_column(packed, field) for field in fields}
        rows = _sum_occurrences_by_hash(pa.record_batch(columns), by)
        return pa.table(rows.filter(pc.not_equal(rows["occurrences"], without)))

    pack = partial(
        _pack_buckets, find=find, by=by, buckets=buckets, only_earliest=without == 0
    )
    packed_df = texts.mapInArrow(pack, f"bucket bigint, {packed_schema}")
    return packed_df.groupBy("bucket").applyInArrow(count_bucket, schema)


def _pack_buckets(
    batches: Batches, find: RowExtractor, by: str, buckets: int, only_earliest: bool
) -> Batches:
    for chunk in arrays.chunk_by_text_size(batches, BUCKET_BYTES):
        rows = pa.concat_batches(list(find([chunk])))
        rows = _sum_occurrences_by_hash(
            rows.append_column("occurrences", pa.repeat(1, len(rows))), by
        )
        if only_earliest:
            rows = rows.filter(pc.greater(rows["occurrences"], 0))
        # Only a chunk's first row per hash must be co-located with those from other chunks. The
        # rest are distributed round-robin.
        is_first = rows["occurrences"].to_numpy() > 0
        bucket_ids = (
            np.where(is_first, rows[by].to_numpy(), np.arange(len(rows))) % buckets
        )
        rows = rows.take(arrays.stable_argsort(bucket_ids))
        bucket_sizes = np.bincount(bucket_ids)
        offsets = arrays.lengths_to_offsets(bucket_sizes[bucket_sizes > 0])
        packed = {"bucket": np.flatnonzero(bucket_sizes)}
        for name, column in zip(rows.column_names, rows.columns, strict=True):
            values = column.fill_null(0).to_numpy()
            null_mask = column.is_null().to_numpy(zero_copy_only=False)
            packed[name] = arrays.to_binary_array(values, offsets * values.itemsize)
            packed[f"{name}_nulls"] = arrays.to_binary_array(null_mask, offsets)
        yield pa.record_batch(packed)


def _unpack_column(packed: pa.Table, field: pa.Field) -> pa.Array:
    """Decode one packed column. Columns are shuffled as binary so Spark can copy them in bulk."""
    values, null_mask = (
        arrays.flatten_bytes(packed[name].combine_chunks())[0]
        for name in (field.name, f"{field.name}_nulls")
    )
    return pa.array(
        values.view(field.type.to_pandas_dtype()), mask=null_mask.view(bool)
    )


def _sum_occurrences_by_hash(rows: pa.RecordBatch, by: str) -> pa.RecordBatch:
    """Sum each hash's ``occurrences`` into its first row in sort order and set the others to 0."""
    hashes = rows[by].to_numpy()
    occurrences = rows["occurrences"].to_numpy().copy()
    rows = rows.drop_columns("occurrences")
    indices = np.flatnonzero(occurrences)
    indices = indices[arrays.duplicate_indices(hashes[indices])]
    other_columns = [name for name in rows.column_names if name != by]
    indices = indices[
        arrays.argsort_rows(rows.select([by, *other_columns]).take(indices))
    ]
    group_starts = np.flatnonzero(arrays.run_start_mask(hashes[indices]))
    totals = np.add.reduceat(occurrences[indices], group_starts)
    occurrences[indices] = 0
    occurrences[indices[group_starts]] = totals
    return rows.append_column("occurrences", pa.array(occurrences))
