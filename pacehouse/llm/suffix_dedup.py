"""Suffix-array deduplication by a depth-limited radix sort.

A *window* is the first ``min_bytes`` bytes of a suffix. An MSD radix sort of the suffixes to that
depth groups equal windows together, and every window after the first in a group is a duplicate.

Shuffling every suffix would move a hundred times the corpus size. Instead, the leading sort digit
is a window's *anchor* (its minimizer): the minimum hash of its shorter substrings. Equal windows
have equal anchors, and adjacent windows usually share one, so a *segment* of about 35 windows is
shuffled as a single string:

1. Count the anchors. Segments with a unique anchor are skipped, and their text is never shuffled.
2. Partition the remaining segments into buckets by anchor, and radix sort each bucket's suffixes.
3. Hot anchors are salted across many buckets. Merge their per-bucket first occurrences in a final
   pass with partial aggregation.

Hashes are only used to route windows. Equality is always checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, lead, pmod, struct, xxhash64

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, Corpus, find_duplicates
from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.llm.spans import remove_spans, merge_spans
from pacehouse.operators.joins import lookup

MIN_BYTES = 100
STRETCHES_PER_BUCKET = 2048
# Per-task batch limits: windows scanned for anchors at once, and bytes sorted at once.
SCAN_WINDOWS = 1 << 16
SORT_BYTES = 1 << 20
# Periodic text has the same anchor throughout, and is split into segments of about this length.
PERIODIC_WINDOWS = 256


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never span documents, and are matched against the original input. Adds
    ``removed_spans``, the maximal removed UTF-8 byte ranges, and ``kept_bytes``, the remaining
    bytes. A range may end mid-character, so ``kept_bytes`` may not be valid UTF-8.

    Null, empty and short texts are left intact. Rows with the same id and text do not count as
    duplicates of each other. See `corpus` for other edge cases.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = Corpus(docs)
    with scratch() as store:
        candidates = store(_find_candidate_segments(corpus.texts, min_bytes))
        first_windows = _first_occurrence_windows(
            corpus.texts, candidates, min_bytes, store
        )
        removed_spans = stored(
            merge_spans(_duplicate_window_spans(candidates, first_windows, min_bytes))
        )
    return remove_spans(corpus, removed_spans, into="kept_bytes")


def _find_candidate_segments(texts: DataFrame, depth: int) -> DataFrame:
    """Return the segments whose anchor is not unique, each assigned to a sort ``bucket``."""
    segments = texts.mapInArrow(
        partial(_anchor_segments, depth=depth),
        f"{DOC_KEY_SCHEMA}, anchor bigint, start int, windows int",
    )
    num_buckets = ceil(col("occurrences") / STRETCHES_PER_BUCKET)
    bucket = col("anchor").bitwiseXOR(pmod(xxhash64(*DOC_KEY, "start"), num_buckets))
    return find_duplicates(segments, "anchor").select(
        *DOC_KEY,
        "start",
        "windows",
        bucket.alias("bucket"),
        (num_buckets > 1).alias("divided"),
    )


def _first_occurrence_windows(
    texts: DataFrame, candidates: DataFrame, depth: int, store: Materializer
) -> DataFrame:
    """Return the runs of candidate windows that have no earlier occurrence."""
    segment = struct("start", "windows", "bucket", "divided")
    segments_by_doc = candidates.groupBy(*DOC_KEY).agg(
        collect_list(segment).alias("stretches")
    )
    segments = lookup(texts, segments_by_doc, DOC_KEY, "inner").mapInArrow(
        partial(_extract_segments, depth=depth),
        f"{DOC_KEY_SCHEMA}, start int, bucket bigint, divided boolean, piece binary",
    )
    sort_buckets = partial(_sort_buckets, depth=depth)
    schema = f"{DOC_KEY_SCHEMA}, start int, windows int, contested binary"
    # Materialize between the two text shuffles so they are never on disk at the same time.
    with scratch() as store_temp:
        partitioned = store_temp(segments).repartition("bucket")
        sorted_segments = partitioned.sortWithinPartitions("bucket", *DOC_KEY, "start")
        first_windows = store(sorted_segments.mapInArrow(sort_buckets, schema))
    salted_groups = first_windows.filter("contested IS NOT NULL").groupBy("contested")
    earliest = salted_groups.agg(
        F.min(struct(*DOC_KEY, "start", "windows")).alias("first")
    )
    return (
        first_windows.filter("contested IS NULL")
        .drop("contested")
        .union(earliest.select("first.*"))
    )


def _duplicate_window_spans(
    candidates: DataFrame, first_windows: DataFrame, depth: int
) -> DataFrame:
    """Return the byte spans of candidate windows that are not first occurrences.

    Run boundaries are encoded as +1/-1 events, so opposite events at the same offset cancel out.
    """

    def boundary_events(runs: DataFrame, sign: int) -> DataFrame:
        stack_expr = (
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (start, step)"
        )
        return runs.selectExpr(*DOC_KEY, stack_expr)

    events_by_offset = (
        boundary_events(candidates, 1)
        .union(boundary_events(first_windows, -1))
        .groupBy(*DOC_KEY, "start")
    )
    next_boundary = lead("start").over(Window.partitionBy(*DOC_KEY).orderBy("start"))
    return (
        events_by_offset.agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("end", next_boundary + depth - 1)
        .filter("step = 1")
    )


def _anchor_segments(batches: Batches, depth: int) -> Batches:
    for chunk in arrays.chunk_by_text_size(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        # Exclusive limit on each text's window starts; later windows would cross into the next text.
        limits = offsets[1:] - depth + 1
        boundaries = np.concatenate([offsets, limits])
        for scan_start in range(0, len(data) - depth + 1, SCAN_WINDOWS):
            scan_end = min(scan_start + SCAN_WINDOWS, len(data) - depth + 1)
            run_starts, anchors = _anchor_runs(
                data[scan_start : scan_end + depth - 1], depth
            )
            starts = np.union1d(
                run_starts + scan_start,
                boundaries[(scan_start < boundaries) & (boundaries < scan_end)],
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            columns = {
                **{name: chunk[name].take(rows) for name in DOC_KEY},
                "anchor": anchors[
                    np.searchsorted(run_starts + scan_start, starts, "right") - 1
                ],
                "start": (starts - offsets[rows]).astype(np.int32),
                "windows": np.diff(starts, append=scan_end).astype(np.int32),
            }
            yield pa.record_batch(columns).filter(starts < limits[rows])


def _anchor_runs(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each segment."""
    width = max(1, depth * 8 // 25)
    hashes = arrays.window_hashes(
        arrays.leading_bytes(arrays.sliding_uint64(data), width), width, 8
    )
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    min_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, depth - width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = np.flatnonzero(arrays.run_start_mask(min_hashes[: len(data) - depth + 1]))
    anchors = hashes[min_hashes[starts] & index_mask].view(np.int64)
    # Keep at least two segments of periodic text so its anchor is counted as a duplicate.
    is_boundary = arrays.run_start_mask(anchors, starts // PERIODIC_WINDOWS)
    is_boundary[1:] |= is_boundary[:-1].copy()
    return starts[is_boundary], anchors[is_boundary]


def _extract_segments(batches: Batches, depth: int) -> Batches:
    for chunk in arrays.chunk_by_text_size(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        segments = chunk["stretches"].flatten()
        rows = arrays.parent_indices(arrays.list_lengths(chunk["stretches"]))
        starts = offsets[rows] + segments.field("start").to_numpy()
        lengths = segments.field("windows").to_numpy() + depth - 1
        for batch_slice in arrays.slice_by_size(lengths, SORT_BYTES):
            yield pa.record_batch(
                {name: chunk[name].take(rows[batch_slice]) for name in DOC_KEY}
                | {
                    name: segments.field(name)[batch_slice]
                    for name in ("start", "bucket", "divided")
                }
                | {
                    "piece": _substrings(
                        data, starts[batch_slice], lengths[batch_slice]
                    )
                }
            )


def _sort_buckets(batches: Batches, depth: int) -> Batches:
    """Yield the runs of windows that are first occurrences within their bucket.

    If the anchor is salted across buckets, each window gets its own row, with its bytes in
    ``contested``.
    """
    for chunk in _chunk_by_bucket(batches):
        bucket_ids = np.cumsum(arrays.run_start_mask(chunk["bucket"].to_numpy()))
        # An exact duplicate of a segment has no first occurrences, so skip sorting its suffixes.
        dedup_keys = (
            bucket_ids << 32 | chunk["piece"].dictionary_encode().indices.to_numpy()
        )
        unique_rows = np.sort(np.unique(dedup_keys, return_index=True)[1])
        chunk, bucket_ids = chunk.take(unique_rows), bucket_ids[unique_rows].astype(
            np.uint64
        )
        data, offsets = arrays.flatten_bytes(chunk["piece"])
        window_counts = np.diff(offsets) - depth + 1
        rows, suffixes = arrays.parent_indices(window_counts), arrays.concat_ranges(
            offsets[:-1], window_counts
        )

        is_first = np.ones(len(suffixes), bool)
        is_first[_duplicate_suffix_indices(data, suffixes, bucket_ids[rows], depth)] = (
            False
        )
        rows, suffixes = rows[is_first], suffixes[is_first]
        is_salted = chunk["divided"].to_numpy(zero_copy_only=False)[rows]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(rows, suffixes - np.arange(len(rows))) | is_salted
        )
        lengths = np.diff(run_starts, append=len(rows))
        rows, suffixes, is_salted = (
            rows[run_starts],
            suffixes[run_starts],
            is_salted[run_starts],
        )

        window_bytes = _substrings(data, suffixes, is_salted * depth)
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOC_KEY},
                "start": pa.array(
                    chunk["start"].to_numpy()[rows] + suffixes - offsets[rows], "i4"
                ),
                "windows": lengths.astype(np.int32),
                "contested": window_bytes.take(
                    pa.array(np.arange(len(rows)), mask=~is_salted)
                ),
            }
        )


def _duplicate_suffix_indices(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return indices of suffixes whose first ``depth`` bytes match an earlier one in their group.

    Each radix pass sorts every group by its next digit (as many bytes as fit in the key alongside
    the group id) and drops suffixes that are now unique. The sort is stable, so the earliest
    occurrence stays first.
    """
    digits = arrays.sliding_uint64(data)
    order = np.arange(len(suffixes))
    sorted_bytes = 0
    digit_bytes = (64 - len(suffixes).bit_length()) // 8
    while width := min(digit_bytes, depth - sorted_bytes):
        digit = arrays.leading_bytes(digits[suffixes[order] + sorted_bytes], width)
        keys = group_ids << np.uint64(8 * width) | digit
        key_order = np.argsort(keys, kind="stable")
        is_run_start = arrays.run_start_mask(keys[key_order])
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        order = order[key_order[is_tied]]
        group_ids = np.cumsum(is_run_start[is_tied], dtype=np.uint64)
        sorted_bytes += width
    return order[~arrays.run_start_mask(group_ids)]


def _chunk_by_bucket(batches: Batches) -> Batches:
    """Rebatch bucket-sorted rows into chunks of about `SORT_BYTES` without splitting a bucket."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(arrays.run_start_mask(rows["bucket"].to_numpy()))
        bucket_sizes = np.add.reduceat(
            arrays.byte_lengths(rows["piece"]), bucket_starts
        )
        offsets = [*bucket_starts.tolist(), len(rows)]
        slices = arrays.slice_by_size(bucket_sizes, SORT_BYTES)
        chunks = [rows[offsets[s.start] : offsets[s.stop]] for s in slices]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
