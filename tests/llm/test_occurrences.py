"""Tests that hashes are counted across chunks and tasks and shuffled as a few packed binary rows."""

import numpy as np
import pyarrow as pa

from pacehouse.llm import occurrences
from tests.llm.samples import documents

SCHEMA = "doc_id bigint, size int"


def sizes(batches):
    for batch in batches:
        negated_lengths = [-len(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": np.array(negated_lengths, np.int32)}
        )


def test_first_row_per_hash_has_total_occurrence_count(spark):
    rows = [*((n, "frequent") for n in range(40)), (None, "frequent"), (50, "once")]
    docs = documents(
        spark, [*rows, (2**63 - 1, "twice"), (-(2**63), "twice")]
    ).repartition(5)
    duplicates = occurrences.find_duplicate_hash_rows(
        docs, sizes, SCHEMA, "size"
    ).collect()
    expected = [*((n, -8, 0) for n in range(40)), (None, -8, 41)]
    expected += [(-(2**63), -5, 2), (2**63 - 1, -5, 0)]
    assert sorted(map(tuple, duplicates), key=str) == sorted(expected, key=str)
    first_occurrences = (
        occurrences.find_first_occurrences(docs, sizes, SCHEMA, "size")
        .orderBy("size")
        .collect()
    )
    assert list(map(tuple, first_occurrences)) == [(None, -8), (-(2**63), -5), (50, -4)]


def test_hot_hash_is_distributed_evenly_across_packed_buckets():
    batch = pa.record_batch({"doc_id": range(700), "text": ["same"] * 700})
    (packed,) = occurrences._pack_buckets(
        [batch], sizes, "size", buckets=7, only_earliest=False
    )
    # The row with the lowest doc_id moves from the first bucket to its hash bucket.
    expected_counts = [99, 100, 100, 101, 100, 100, 100]
    assert packed["size"].to_pylist() == [
        np.full(n, -4, np.int32).tobytes() for n in expected_counts
    ]
