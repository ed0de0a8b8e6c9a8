"""Pack tokenized documents into training sequences with little padding.

Documents are split into pieces that fit in a sequence. Only the length histogram is collected to
the driver, where `packing_plan` turns it into numbered slots for each length. Pieces are numbered
within each length, and the n-th piece is assigned to the n-th slot. The pieces are shuffled once
for numbering, and once more if `build_sequences` concatenates them.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.bpe import ENCODE_BYTES, Tokenizer
from pacehouse.llm.corpus import doc_id, unicode_text
from pacehouse.llm.packing_plan import PackingPlan, plan_sequences
from pacehouse.llm.scratch import stored
from pacehouse.llm.tables import literal_table

CONTEXT_LENGTH = 2048
# Pieces of each length are numbered in shards of about this size, with at most MAX_SHARDS shards.
PIECES_PER_SHARD = 256
MAX_SHARDS = 1 << 16

_TOKEN_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of up to ``window`` tokens.

    Each piece has a ``doc_id``, a ``start`` and ``length`` in tokens, the document's total token
    count in ``doc_tokens``, and its ``tokens`` as little-endian unsigned 32-bit integers. A document
    that fits in the window is never split. Null or empty text yields one piece containing only
    ``end_id``. Rows are neither filtered by id nor deduplicated. Other columns are dropped.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in arrays.chunk_by_text_size(batches, ENCODE_BYTES):
            ids, offsets = tokenizer.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(_TOKEN_DTYPE)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // window)
            doc_idx = arrays.parent_indices(counts)
            starts = arrays.concat_ranges(0 * counts, counts, window)
            lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
            byte_offsets = arrays.lengths_to_offsets(lengths) * _TOKEN_DTYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "tokens": arrays.to_binary_array(ids.view(np.uint8), byte_offsets),
                }
            )

    schema = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary"
    )
    return docs.select(doc_id(), unicode_text()).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Raises ValueError unless every ``length`` is between 1 and ``window``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Pieces in a sequence are
    contiguous from offset 0, and duplicate rows each get a slot. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    original_columns = pieces.columns
    # Use placeholder column names, since Parquet rejects some names that a DataFrame allows.
    fields = [f"field_{i}" for i in range(len(original_columns))]
    rows = stored(
        pieces.select(col("length").cast("bigint"), "*").toDF("length", *fields)
    )

    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    slot_ranges = literal_table(
        pieces.sparkSession,
        _places(plan_sequences(histogram, window)),
        "length bigint, first bigint, stop bigint, each int, sequence bigint, offset bigint",
    )
    joined = _number_rows_by_length(rows, histogram, fields).join(
        broadcast(slot_ranges), "length"
    )
    return (
        joined.filter("first <= number AND number < stop")
        .selectExpr(
            *fields,
            "sequence + (number - first) DIV each",
            "offset + (number - first) % each * length",
        )
        .toDF(*original_columns, "sequence_id", "offset")
    )


def build_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed pieces from `split_into_pieces` into one row per ``sequence_id``.

    ``tokens`` is padded to ``window`` unless its length is already a power of two. ``pieces``
    lists each piece's offset, length, document id and start, for building attention masks.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "tokens")
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = expr(f"if(bit_count(length) = 1, length, {window})").cast("int")
    padding = lit(np.array(pad_id, _TOKEN_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "length",
        rpad(tokens, padded_length * _TOKEN_DTYPE.itemsize, padding).alias("tokens"),
        transform("pieces", lambda piece: piece.dropFields("tokens")).alias("pieces"),
    )


def _number_rows_by_length(
    rows: DataFrame, histogram: dict[int, int], fields: list[str]
) -> DataFrame:
    """Assign each materialized row a zero-based ``number`` among the rows of the same length.

    A row's position in its file is stable across task retries and distinguishes duplicate rows.
    """
    length_counts = literal_table(
        rows.sparkSession, histogram.items(), "length bigint, pieces bigint"
    )
    num_shards = least(ceil(col("pieces") / PIECES_PER_SHARD), lit(MAX_SHARDS))
    # Keep the task number at the start of the file name and drop the random suffix.
    row_position = struct(
        substring_index("_metadata.file_name", "-", 2), "_metadata.row_index"
    )
    sharded = (
        rows.select(
            "*", row_position.alias("place"), col("_metadata.file_name").alias("file")
        )
        .join(broadcast(length_counts), "length")
        .withColumn("shard", pmod(xxhash64("place"), num_shards))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_counts = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_counts.select(
        "length", "shard", (running_count - col("count")).alias("before")
    )
    shard_row_number = row_number().over(
        Window.partitionBy("length", "shard").orderBy("place", "file")
    )
    numbered = sharded.withColumn("in_shard", shard_row_number).join(
        shard_offsets, ["length", "shard"]
    )
    return numbered.selectExpr("length", *fields, "before + in_shard - 1 AS number")


def _places(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Map ranges of same-length pieces to ranges of sequences.

    Yields (length, first piece, exclusive stop, pieces per sequence, first sequence, offset).
    """
    assigned, first_sequence = Counter(), 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_piece = assigned[length]
            assigned[length] += per_sequence * num_sequences
            yield length, first_piece, assigned[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += num_sequences
