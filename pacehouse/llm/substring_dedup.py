"""Exact and near-duplicate passage removal using compact windows (Peng et al., SIGMOD 2023).

A passage's tokens are its word shingles. Similar passages are likely to have the same minimum token
under a random hash. The Cartesian tree of a text's hashes groups all its passages by that token: a
node represents the passages that contain it and lie within its subtree, its *compact window*. Only
about one token in 23 has a window wide enough for a passage.

1. Join the windows of the hash functions in each *band* on their intervals. Each overlap is a
   *segment* of passages with the same min-hash under all of them, which forms its ``signature``.
2. Match each segment to the earliest one with the same signature, so the work is linear in the
   number of duplicates. Merge matches that overlap in both documents into one candidate passage.
3. Verify each candidate against the two texts.
4. If the earliest documents with a passage's signatures do not contain the passage, another one
   still may. Compare those few passages by content hash so that no exact duplicate is missed.
5. Compare segments that may still contain removable words with the other distinct earlier sources
   of their signature, in growing batches, until the words are removed or the sources are exhausted.
   Documents are compared in blocks, so each text is shuffled once per block, not once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, Corpus
from pacehouse.llm.occurrences import (
    find_first_occurrences,
    find_duplicate_hash_rows,
    shuffle_partitions,
)
from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.llm.spans import remove_spans, merge_spans
from pacehouse.llm.words import SHINGLE_WORDS, Words
from pacehouse.operators.joins import lookup

SOURCE_KEY = ["source_id", "source_variant"]
# Approximate size of a signature's first batch of sources, and the growth factor for later batches.
BATCH_GROWTH_FACTOR = 16
# Target bytes of text per block. Each document adds an overhead of `_DOCUMENT_BYTES`.
BLOCK_BYTES = 1 << 21

_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, signature bigint, start int, end int"
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, source_id bigint"

# Per-document overhead, which limits the number of pairs between two blocks of short texts.
_DOCUMENT_BYTES = 1 << 12
# Number of matches or words processed at a time, to bound memory usage.
_SLICE_SIZE = 1 << 17

# The multiplier permutes 32-bit positions, and its modular inverse restores them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)
# Prevents floating-point error from rejecting a range that is exactly at the threshold.
_SUM_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PassageSearchConfig:
    """Duplicate passage criteria and LSH parameters for the near-duplicate search.

    A minimum-length passage with similarity ``s`` to its source shares a signature with it with
    probability ``1 - (1 - s ** hashes_per_band) ** bands``: 99.4% at the threshold by default.
    Longer passages have more chances to match.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 5
    hashes_per_band: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a passage must hold a shingle, and a shingle a word")
        if not 0 < self.threshold <= 1 or min(self.bands, self.hashes_per_band) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a signature needs hashes"
            )

    @property
    def min_tokens(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id.

    Words are split on ASCII whitespace, with A-Z lowercased. Every sequence of ``min_words`` words
    that occurs in an earlier document is removed. A passage of at least that length is also
    removed, with high probability, if it begins and ends with shingles of an earlier passage and
    the Jaccard similarity of their shingle sets meets the threshold.

    Adds the columns ``kept_text`` and ``removed_spans``. Each span is a word-aligned range of UTF-8
    bytes, with the ``source_id`` of a document that contains the passage. Passages repeated only
    within one document are kept, and null, empty and short texts are unchanged. Rows with the same
    id and text are not deduplicated against each other. See `corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    search = search or PassageSearchConfig()
    compute_segments = partial(_signature_segments, search=search)
    with scratch() as materialize:
        shared_segments = materialize(
            find_duplicate_hash_rows(
                corpus.texts, compute_segments, _SEGMENT_SCHEMA, "signature"
            )
        )
        with scratch() as materialize_temp:
            candidates = materialize_temp(_generate_candidates(shared_segments))
            doc_candidates = materialize_temp(
                _add_source_passages(candidates, corpus.texts)
            )
            results = materialize_temp(
                _compare_with_sources(doc_candidates, corpus.texts, search)
            )
            resolved_spans = _resolve_by_content_hash(
                results.filter("unsettled IS NOT NULL")
            )
            removed_spans = materialize(
                _merged(_filter_verified(results).unionByName(resolved_spans))
            )
            unresolved = materialize(
                _unresolved_segments(shared_segments, candidates, removed_spans)
            )
        excerpts = materialize(_extract_excerpts(corpus.texts, unresolved))
        removed_spans = stored(
            _add_spans_from_other_sources(removed_spans, excerpts, search, materialize)
        )
    deduplicated = remove_spans(corpus, removed_spans, into="kept_text")
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _generate_candidates(segments: DataFrame) -> DataFrame:
    """Pair document ranges with ranges of the earliest document that shares their ``signatures``.

    ``starts`` and ``ends`` hold the bounds of each candidate's matching segments.
    """
    source_columns = [*SOURCE_KEY, "source_start", "source_end"]
    occurrences = segments.select("signature", *DOC_KEY, "start", "end", "occurrences")
    first_occurrences = (
        occurrences.filter("occurrences > 0")
        .drop("occurrences")
        .toDF("signature", *source_columns)
    )
    duplicates = occurrences.filter("occurrences = 0").drop("occurrences")
    matches = lookup(duplicates, first_occurrences.hint("shuffle_hash"), ["signature"])
    num_buckets = max(segments.count() // _SLICE_SIZE, 4 * shuffle_partitions(segments))
    pair_hash = xxhash64(*DOC_KEY, *SOURCE_KEY)
    matches = matches.withColumns(
        {"pair": pair_hash, "bucket": pmod(pair_hash, lit(num_buckets))}
    )
    return matches.groupBy("bucket").applyInArrow(
        _matches_to_candidates,
        f"{DOC_KEY_SCHEMA}, source_id bigint, source_variant bigint, start int, end int,"
        " source_start int, source_end int,"
        " signatures array<bigint>, starts array<int>, ends array<int>",
    )


def _add_spans_from_other_sources(
    removed_spans: DataFrame,
    excerpts: DataFrame,
    search: PassageSearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Extend ``removed_spans`` with spans verified against any earlier source of a signature."""
    compute_shingles = partial(_segment_shingles, search=search)
    first_occurrences = find_first_occurrences(
        excerpts, compute_shingles, f"{DOC_KEY_SCHEMA}, token bigint, word int", "token"
    )
    new_words = first_occurrences.groupBy(*DOC_KEY).agg(
        collect_list("word").alias("new")
    )
    annotated = lookup(
        lookup(excerpts, new_words.hint("shuffle_hash"), DOC_KEY),
        removed_spans.hint("shuffle_hash"),
        DOC_KEY,
    )
    schema = f"{excerpts.schema.toDDL()}, uncut array<int>"
    unresolved = materialize(
        annotated.mapInArrow(partial(_unresolved_documents, search=search), schema)
    )
    if unresolved.isEmpty():
        return removed_spans

    # Documents whose most frequent signature has the same origin need mostly the same sources.
    clustered = unresolved.withColumn("family", array_max("stretches").origin)
    unresolved = _assign_partitions(
        clustered, _count_partitions(clustered, "family"), "family"
    )
    unresolved = materialize(
        unresolved.withColumn("block", xxhash64("family", "part")).drop(
            "family", "part"
        )
    )
    source_docs = (
        materialize(_find_source_documents(excerpts, unresolved))
        .withColumn("block", explode("blocks"))
        .drop("blocks")
    )
    partition_counts = materialize(_count_partitions(source_docs, "block"))
    partition_ids = explode(sequence(lit(0), col("parts") - 1))
    unresolved = lookup(unresolved, partition_counts, ["block"], "inner").withColumn(
        "part", partition_ids
    )
    sampling_key = pmod(xxhash64(*DOC_KEY), lit(1 << 30)) / (1 << 30)
    source_docs = _assign_partitions(source_docs, partition_counts, "block").withColumn(
        "lot", sampling_key
    )
    # Blocks are expensive to process for their size, so their partitions must not be coalesced.
    unresolved_groups, source_groups = (
        df.repartition(shuffle_partitions(df), "block", "part").groupBy("block", "part")
        for df in (unresolved, source_docs)
    )

    def verify_cogroup(opened: pa.Table, source_docs: pa.Table) -> pa.Table:
        return pa.table(_verify_block(opened, source_docs, search))

    new_spans = materialize(
        unresolved_groups.cogroup(source_groups).applyInArrow(
            verify_cogroup, _SPAN_SCHEMA
        )
    )
    return _merged(
        removed_spans.select(*DOC_KEY, inline("removed_spans")).unionByName(new_spans)
    )


def _unresolved_segments(
    segments: DataFrame, candidates: DataFrame, removed_spans: DataFrame
) -> DataFrame:
    """Collect unremoved segments that repeat a signature, along with its earlier occurrences.

    Segments are grouped by document into ``stretches``. Each has the ``occurrences`` count of its
    signature and an ``origin``, the key hash of the earliest document with that signature.
    """
    doc_key = struct(*DOC_KEY)
    is_remaining = ~_is_removed(col("start"), col("end"))
    remaining = lookup(candidates, removed_spans.hint("shuffle_hash"), DOC_KEY).filter(
        is_remaining
    )
    matched_segments = inline(arrays_zip("signatures", "starts", "ends"))
    remaining = remaining.select(
        *DOC_KEY, "removed_spans", matched_segments.alias("signature", "start", "end")
    )
    last_occurrences = (
        remaining.filter(is_remaining)
        .groupBy("signature")
        .agg(F.max(doc_key).alias("last"))
    )
    frequent_signatures = lookup(
        segments.filter("occurrences > 2"), last_occurrences, ["signature"], "inner"
    )
    frequent_signatures = frequent_signatures.filter(doc_key < col("last")).select(
        "signature", "occurrences", "last", F.hash(*DOC_KEY).alias("origin")
    )
    required_segments = lookup(
        segments.drop("occurrences"),
        frequent_signatures.hint("shuffle_hash"),
        ["signature"],
        "inner",
    ).filter(doc_key <= col("last"))
    segment = struct("occurrences", "origin", "signature", "start", "end")
    return required_segments.groupBy(*DOC_KEY).agg(
        collect_list(segment).alias("stretches")
    )


def _extract_excerpts(texts: DataFrame, contested: DataFrame) -> DataFrame:
    """Trim each ``text`` to the range spanning its segments, adding ``offset`` and ``size``."""
    start = array_min("stretches.start")
    end = array_max("stretches.end")
    contested = contested.withColumns({"offset": start, "size": end - start})
    excerpt = col("text").cast("binary").substr(col("offset") + 1, col("size"))
    joined = lookup(texts, contested.hint("shuffle_hash"), DOC_KEY, "inner")
    return joined.withColumn("text", excerpt.cast("string"))


def _find_source_documents(excerpts: DataFrame, opened: DataFrame) -> DataFrame:
    """Find documents sharing a signature with unresolved segments, and the ``blocks`` of those."""
    signature = explode(array_distinct("stretches.signature")).alias("signature")
    signature_blocks = opened.select("block", signature).groupBy("signature")
    signature_blocks = signature_blocks.agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    doc_blocks = lookup(
        excerpts.select(*DOC_KEY, signature), signature_blocks, ["signature"], "inner"
    ).groupBy(*DOC_KEY)
    doc_blocks = doc_blocks.agg(
        array_distinct(flatten(collect_set("blocks"))).alias("blocks")
    )
    return lookup(excerpts, doc_blocks.hint("shuffle_hash"), DOC_KEY, "inner")


def _count_partitions(docs: DataFrame, group: str) -> DataFrame:
    """Count the block-sized partitions (``parts``) needed for each group of documents."""
    total_bytes = F.sum(col("size").cast("bigint") + _DOCUMENT_BYTES)
    return docs.groupBy(group).agg(
        ceil(total_bytes / BLOCK_BYTES).cast("int").alias("parts")
    )


def _assign_partitions(
    docs: DataFrame, partition_counts: DataFrame, group: str
) -> DataFrame:
    """Assign each document to a hash partition (``part``) within its group."""
    partition_id = pmod(F.hash(*DOC_KEY), "parts")
    return (
        lookup(docs, partition_counts, [group], "inner")
        .withColumn("part", partition_id)
        .drop("parts")
    )


def _is_removed(start: Column, end: Column) -> Column:
    is_covered = exists(
        "removed_spans", lambda span: (span.start <= start) & (end <= span.end)
    )
    return coalesce(is_covered, lit(False))


def _merged(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, F.min("source_id").alias("source_id"))


def _add_source_passages(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's ``candidates``, attaching the source ``passage`` to each."""
    joined = lookup(candidates, texts.toDF(*SOURCE_KEY, "text"), SOURCE_KEY, "inner")
    passage = expr(
        "if(doc_id <=> source_id AND variant = source_variant, '',"
        " string(substring(binary(text), source_start + 1, source_end - source_start)))"
    )
    candidate = struct(
        "start", "end", "starts", "ends", "source_id", passage.alias("passage")
    )
    # Extract passages before aggregating, or the join would hold a copy of the source per candidate.
    projected = joined.select(*DOC_KEY, candidate.alias("candidate"))
    return projected.groupBy(*DOC_KEY).agg(
        collect_list("candidate").alias("candidates")
    )


def _compare_with_sources(
    doc_candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    schema = f"{_SPAN_SCHEMA}, unsettled bigint"
    return lookup(texts, doc_candidates, DOC_KEY, "inner").mapInArrow(
        partial(_verify_candidates, search=search), schema
    )


def _filter_verified(findings: DataFrame) -> DataFrame:
    return findings.filter("unsettled IS NULL").drop("unsettled")


def _resolve_by_content_hash(passages: DataFrame) -> DataFrame:
    """Return minimum-length passages whose hash (``unsettled``) occurs in an earlier document."""
    first_occurrences = passages.groupBy("unsettled").agg(
        F.min(struct(*DOC_KEY)).alias("first")
    )
    duplicates = lookup(passages, first_occurrences, ["unsettled"]).filter(
        struct(*DOC_KEY) != col("first")
    )
    return duplicates.select(
        *DOC_KEY, "start", "end", col("first.doc_id").alias("source_id")
    )


def _signature_segments(batches: Batches, search: PassageSearchConfig) -> Batches:
    for chunk in arrays.chunk_by_text_size(batches):
        text = _Tokenized(chunk["text"], search)
        for band in range(search.bands):
            signatures, first, last = _band_segments(text, band, search)
            spans = text.located(chunk, first, last + search.min_words)
            yield spans.add_column(
                len(DOC_KEY), "signature", pa.array(signatures.view(np.int64))
            )


def _band_segments(
    text: "_Tokenized", band: int, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a band's signatures and the first and last starts of their minimum-length passages."""
    min_tokens = search.min_tokens
    bounds = text.words.bounds
    token_ends = bounds[1:] - search.shingle_words + 1
    hash_ids = (
        np.arange(search.hashes_per_band, dtype=np.uint64)
        + band * search.hashes_per_band
    )
    trees = []
    for seed in arrays.mix64(hash_ids + arrays.GOLDEN_RATIO):
        ranks = arrays.mix64(text.tokens ^ seed)
        left, root, right = compact_windows(ranks, bounds[:-1], token_ends, min_tokens)
        first, last = np.maximum(left, root - min_tokens + 1), np.minimum(
            root, right - min_tokens
        )
        trees.append((first, last, ranks[root]))

    # Each tree's start intervals partition the text, so an overlap begins wherever one of them does.
    starts = np.sort(np.concatenate([first for first, _, _ in trees]))
    starts = starts[arrays.run_start_mask(starts)]
    signatures = np.zeros(len(starts), np.uint64)
    ends = np.full(len(starts), bounds[-1])
    for first, last, min_hashes in trees:
        window = np.searchsorted(first, starts, "right") - 1
        signatures = arrays.mix64(signatures + min_hashes[window])
        ends = np.minimum(ends, last[window])
    return signatures, starts, ends


def compact_windows(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_size: int
) -> np.ndarray:
    """Return each range's Cartesian tree nodes whose subtrees have at least ``min_size`` ranks.

    The three rows hold each subtree's start, root and end, sorted by root. All trees are built
    together, one level at a time. Ties are broken by permuted position, which keeps the trees of
    repetitive text shallow.
    """
    permuted_positions = np.arange(len(ranks) + 1, dtype=np.uint32) * np.uint32(
        _PERMUTATION_MULTIPLIER
    )
    keys = (
        np.append(ranks, np.uint64(0)) & np.uint64(0xFFFFFFFF00000000)
        | permuted_positions
    )
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := ends - starts >= min_size).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            ::2
        ]
        roots = (min_keys.astype(np.uint32) * np.uint32(_PERMUTATION_INVERSE)).astype(
            np.int64
        )
        levels.append(np.stack([starts, roots, ends]))
        starts = _interleave(starts, roots + 1)
        ends = _interleave(roots, ends)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def _matches_to_candidates(matches: pa.Table) -> pa.Table:
    """Merge the matches in a bucket of document pairs into candidate passages."""
    starts, ends, pair_hashes = (
        matches[name].to_numpy() for name in ("start", "end", "pair")
    )
    order = np.argsort(starts.astype(np.int64) << 32 | ends)
    pair_ids = pa.array(pair_hashes).dictionary_encode().indices.to_numpy()
    matches = _take_rows(matches, order[arrays.stable_argsort(pair_ids[order])])
    range_columns = ["start", "end", "source_start", "source_end"]
    group_starts, ranges = _merge_overlapping_matches(
        np.stack([matches[name].to_numpy() for name in [*range_columns, "pair"]])
    )
    offsets = np.append(group_starts, len(matches))
    list_columns = ("signature", "start", "end")
    return pa.table(
        {
            **{
                name: matches[name].take(group_starts)
                for name in [*DOC_KEY, *SOURCE_KEY]
            },
            **dict(zip(range_columns, ranges[:4].astype(np.int32), strict=True)),
            **{
                f"{name}s": arrays.to_list_array(matches[name], offsets)
                for name in list_columns
            },
        }
    )


def _merge_overlapping_matches(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive matches that overlap in both texts.

    The rows of ``matches`` are start, end, source start, source end and a source identifier.
    Returns the index of the first match in each group, and the merged ranges.
    """
    starts, ends, source_starts, source_ends, source_ids = matches
    is_group_start = arrays.run_start_mask(source_ids)
    is_group_start[1:] |= (
        (starts[1:] >= ends[:-1])
        | (source_starts[1:] >= source_ends[:-1])
        | (source_ends[1:] <= source_starts[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    starts, source_starts = (
        np.minimum.reduceat(row, group_starts) for row in (starts, source_starts)
    )
    ends, source_ends = (
        np.maximum.reduceat(row, group_starts) for row in (ends, source_ends)
    )
    return group_starts, np.stack(
        [starts, ends, source_starts, source_ends, source_ids[group_starts]]
    )


def _verify_candidates(batches: Batches, search: PassageSearchConfig) -> Batches:
    """Yield verified spans and unresolved minimum-length passages.

    Verified spans have a ``source_id``. Unresolved passages have a content hash in ``unsettled``.
    """
    for chunk in _chunk_candidates(batches):
        candidates = chunk["candidates"].flatten()
        targets = _Tokenized(chunk["text"], search)
        sources = _Tokenized(candidates.field("passage"), search)
        rows = arrays.parent_indices(arrays.list_lengths(chunk["candidates"]))

        bounds = sources.words.bounds
        pairs = np.stack(
            [*targets.word_ranges(rows, candidates), bounds[:-1], bounds[1:]]
        )
        is_exact_match = np.zeros(len(targets.words.starts) + 1, bool)
        spans = []
        unmatched_counts = pairs[1] - pairs[0] - search.min_words + 1
        for pair_ids, positions, _ in _find_shared_hashes(
            targets.passages, sources.passages, pairs, search.min_words
        ):
            is_exact_match[positions] = True
            unmatched_counts -= np.bincount(pair_ids, minlength=len(unmatched_counts))
            first, last = arrays.equal_run_bounds(
                pair_ids, positions - np.arange(len(positions))
            )
            spans.append(
                np.stack(
                    [
                        pair_ids[first],
                        positions[first],
                        positions[last] + search.min_words,
                    ]
                )
            )
        inexact_ids = np.flatnonzero(unmatched_counts)
        for pair_ids, starts, ends in _find_similar_ranges(
            targets, sources, pairs[:, inexact_ids], search
        ):
            spans.append(np.stack([inexact_ids[pair_ids], starts, ends]))
        pair_ids, starts, ends = np.concatenate(spans, axis=1)
        source_ids = candidates.field("source_id").take(pair_ids)
        yield _build_verification_results(
            targets.located(chunk, starts, ends), source_ids, None
        )

        # An exact duplicate matches in every band, as does its original if that was not the source.
        rows = np.repeat(rows, arrays.list_lengths(candidates.field("starts")))
        segment_bounds = [
            candidates.field(name).flatten() for name in ("starts", "ends")
        ]
        starts, ends = targets.word_ranges(
            rows, pa.StructArray.from_arrays(segment_bounds, ["start", "end"])
        )
        start_counts = np.bincount(starts, minlength=len(is_exact_match))
        end_counts = np.bincount(
            ends - search.min_words + 1, minlength=len(is_exact_match)
        )
        starts = np.flatnonzero(
            (np.cumsum(start_counts - end_counts) == search.bands) & ~is_exact_match
        )
        hashes = pa.array(targets.passages[starts].view(np.int64))
        yield _build_verification_results(
            targets.located(chunk, starts, starts + search.min_words), None, hashes
        )


def _chunk_candidates(batches: Batches) -> Batches:
    """Split batches like `arrays.chunk_by_text_size`, but include source passages in the size.

    The passages can be much larger than the text itself.
    """
    for batch in batches:
        passage_sizes = arrays.byte_lengths(
            batch["candidates"].flatten().field("passage")
        )
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(batch["candidates"]))
        row_sizes = arrays.byte_lengths(batch["text"]) + np.diff(
            arrays.lengths_to_offsets(passage_sizes)[offsets]
        )
        for row_slice in arrays.slice_by_size(row_sizes, arrays.CHUNK_BYTES):
            yield batch[row_slice]


def _find_shared_hashes(
    target: np.ndarray, source: np.ndarray, pairs: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the ``width``-word hashes that target ranges share with their sources, in batches.

    The four rows of ``pairs`` are the start and end of the target and source word ranges. Yields
    each match's pair index, target position and first position within the source range.
    """
    lengths = np.maximum(pairs[1::2] - pairs[::2] - width + 1, 0)
    for pair_slice in arrays.slice_by_size(lengths.sum(axis=0), _SLICE_SIZE):
        pair_ids, (target_lengths, source_lengths) = (
            np.arange(pair_slice.start, pair_slice.stop),
            lengths[:, pair_slice],
        )
        target_pos = arrays.concat_ranges(pairs[0, pair_slice], target_lengths)
        source_pos = arrays.concat_ranges(pairs[2, pair_slice], source_lengths)
        salts = arrays.mix64(pair_ids.view(np.uint64))
        match_indices = _places(
            target[target_pos] + salts.repeat(target_lengths),
            source[source_pos] + salts.repeat(source_lengths),
        )
        is_match = match_indices >= 0
        yield pair_ids.repeat(target_lengths)[is_match], target_pos[
            is_match
        ], source_pos[match_indices[is_match]]


def _find_similar_ranges(
    target: "_Tokenized",
    source: "_Tokenized",
    pairs: np.ndarray,
    search: PassageSearchConfig,
) -> Iterator[np.ndarray]:
    """Yield the pair index, start and end of each long enough word range similar to its source.

    Starts from the range spanning all shared tokens, and splits any range below the threshold where
    the texts differ most. Splits fall between runs of matches that are consecutive in both texts.
    The splitting is vectorized across pairs.
    """
    for pair_ids, target_pos, source_pos in _find_shared_hashes(
        target.tokens, source.tokens, pairs, search.shingle_words
    ):
        indices = np.arange(len(target_pos))
        run_first, run_last = arrays.equal_run_bounds(
            pair_ids, target_pos - indices, source_pos - indices
        )
        gaps = (
            target_pos[run_first[1:]]
            - target_pos[run_last[:-1]]
            + np.abs(source_pos[run_first[1:]] - source_pos[run_last[:-1]])
        )
        occurrence_index = _OccurrenceIndex(target.repeats.previous[target_pos])
        first, last = arrays.equal_run_bounds(pair_ids[run_first])
        while (
            is_long_enough := target_pos[run_last[last]]
            - target_pos[run_first[first]]
            + 1
            >= search.min_tokens
        ).any():
            first = first[is_long_enough]
            last = last[is_long_enough]
            starts = target_pos[run_first[first]]
            ends = target_pos[run_last[last]] + 1
            runs = arrays.concat_ranges(first, last - first + 1)
            offsets = arrays.lengths_to_offsets(last - first + 1)[:-1]
            source_starts = np.minimum.reduceat(source_pos[run_first[runs]], offsets)
            source_ends = np.maximum.reduceat(source_pos[run_last[runs]], offsets) + 1
            intersection_sizes = occurrence_index.distinct(
                run_first[first], run_last[last] + 1, since=starts
            )
            total_sizes = target.repeats.distinct(starts, ends, since=starts)
            total_sizes += source.repeats.distinct(
                source_starts, source_ends, since=source_starts
            )
            is_similar = (
                intersection_sizes / (total_sizes - intersection_sizes)
                >= search.threshold
            )
            spans = np.stack(
                [pair_ids[run_first[first]], starts, ends + search.shingle_words - 1]
            )
            yield spans[:, is_similar]

            first = first[~is_similar]
            last = last[~is_similar]
            runs = arrays.concat_ranges(first, last - first)
            range_ids = arrays.parent_indices(last - first)
            scale = 1 / np.maximum(run_last[last] - run_first[first] - 1, 1)
            scores = gaps[runs] - np.abs(
                (run_last[runs] - run_first[first][range_ids]) * scale[range_ids] - 0.5
            )
            max_scores = np.maximum.reduceat(
                scores, arrays.lengths_to_offsets(last - first)[:-1]
            )
            best_indices = np.flatnonzero(scores == max_scores[range_ids])
            splits = runs[best_indices[arrays.run_start_mask(range_ids[best_indices])]]
            first = _interleave(first, splits + 1)
            last = _interleave(splits, last)


def _segment_shingles(batches: Batches, search: PassageSearchConfig) -> Batches:
    """Yield the ``token`` at each ``word`` position covered by a document's segments."""
    for chunk in arrays.chunk_by_text_size(batches):
        text = _Stretched(chunk, search)
        positions = np.flatnonzero(text.held_tokens())
        rows = arrays.parent_indices(text.words.counts)[positions]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOC_KEY},
                "token": text.tokens[positions].view(np.int64),
                "word": (positions - text.words.bounds[rows]).astype(np.int32),
            }
        )


def _unresolved_documents(batches: Batches, search: PassageSearchConfig) -> Batches:
    """Yield documents with words that may still be removed (``uncut``).

    Only segments containing those words are kept. Shingles at the ``new`` word positions occur in
    no earlier document; all others count as previously seen.
    """
    for chunk in arrays.chunk_by_text_size(batches):
        text = _Stretched(chunk, search)
        is_covered = text.held_tokens()
        salted_tokens = text.own_tokens()
        covered_pos = np.flatnonzero(is_covered)
        is_new = (
            _places(
                salted_tokens[covered_pos],
                salted_tokens[text.listed_words(chunk["new"])],
            )
            >= 0
        )
        seen_pos = covered_pos[~is_new]
        new_pos = covered_pos[is_new]
        scores = np.zeros(len(is_covered))
        # Jaccard similarity compares sets, so a token equal to the previous one adds nothing.
        scores[seen_pos] = (1 - search.threshold) * arrays.run_start_mask(text.tokens)[
            seen_pos
        ]
        scores[new_pos[np.unique(text.tokens[new_pos], return_index=True)[1]]] = (
            -search.threshold
        )
        feasible_ranges = [np.zeros((2, 0), np.int64)]
        for start, end in zip(*arrays.true_run_bounds(is_covered), strict=True):
            seen_offsets = (
                seen_pos[slice(*np.searchsorted(seen_pos, [start, end]))] - start
            )
            feasible_ranges.append(
                start + _feasible_ranges(seen_offsets, scores[start:end], search)
            )
        rows = arrays.parent_indices(arrays.list_lengths(chunk["removed_spans"]))
        is_removed = text.within(
            *text.word_ranges(rows, chunk["removed_spans"].flatten())
        )
        unresolved_words = np.flatnonzero(
            text.within(*np.concatenate(feasible_ranges, axis=1)) & ~is_removed
        )

        is_unresolved = text.stretches_with(unresolved_words)
        offsets = np.searchsorted(text.rows[is_unresolved], np.arange(len(chunk) + 1))
        segments = arrays.to_list_array(
            chunk["stretches"].flatten().filter(is_unresolved), offsets
        )
        offsets = np.searchsorted(unresolved_words, text.words.bounds)
        relative_pos = unresolved_words - np.repeat(
            text.words.bounds[:-1], np.diff(offsets)
        )
        docs = chunk.drop_columns(["new", "removed_spans"])
        yield (
            docs.set_column(docs.column_names.index("stretches"), "stretches", segments)
            .append_column(
                "uncut", arrays.to_list_array(relative_pos.astype(np.int32), offsets)
            )
            .filter(arrays.list_lengths(segments) > 0)
        )


def _feasible_ranges(
    seen_pos: np.ndarray, scores: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return the starts and ends of the longest word ranges that could be similar to a source.

    A source can only share the previously seen tokens, at ``seen_pos``. A feasible range therefore
    starts and ends at such tokens, and their proportion in it meets the threshold, meaning that the
    sum of its ``scores`` is non-negative.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    max_end_sums = np.maximum.accumulate(prefix_sums[seen_pos[::-1] + 1])
    # A range's first token always counts, even if it repeats the token before the range.
    required_sums = prefix_sums[seen_pos + 1] - (1 - search.threshold) - _SUM_TOLERANCE
    last_pos = seen_pos[::-1][np.searchsorted(max_end_sums, required_sums)]
    return np.stack([seen_pos, last_pos + search.shingle_words])[
        :, last_pos - seen_pos + 1 >= search.min_tokens
    ]


def _verify_block(
    opened: pa.Table, source_docs: pa.Table, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Return the spans in a block of unresolved documents that match a block of sources."""
    opened = _take_rows(opened, arrays.argsort_rows(opened.select(DOC_KEY)))
    source_docs = _take_rows(
        source_docs, arrays.argsort_rows(source_docs.select(DOC_KEY))
    )
    targets = _Stretched(opened, search)
    sources = _Stretched(source_docs, search)
    keys = pa.table(
        {name: pa.chunked_array([opened[name], source_docs[name]]) for name in DOC_KEY}
    )
    # Number of source documents that precede each unresolved document.
    earlier_counts = np.flatnonzero(
        arrays.argsort_rows(keys) < len(opened)
    ) - np.arange(len(opened))

    distinct_segments = _deduplicate_source_segments(targets, sources)
    _, counts = np.unique(sources.signatures[distinct_segments], return_counts=True)
    sampling_ranks = source_docs["lot"].to_numpy()[
        sources.rows[distinct_segments]
    ] * counts.repeat(counts)
    unresolved_words = targets.listed_words(opened["uncut"])
    pending = np.lexsort([targets.ends, targets.starts])
    # Track the maximum end and the earliest source of the spans starting at each word.
    max_ends = np.zeros(len(targets.words.starts), np.int64)
    earliest_sources = np.full(len(max_ends), len(source_docs))
    rank_start, rank_end = 0, BATCH_GROWTH_FACTOR
    while len(pending) and (sampling_ranks >= rank_start).any():
        batch = distinct_segments[
            (rank_start <= sampling_ranks) & (sampling_ranks < rank_end)
        ]
        for pairs in _candidate_range_pairs(
            targets, pending, sources, batch, earlier_counts
        ):
            for pair_ids, starts, ends in _find_similar_ranges(
                targets, sources, pairs[:4], search
            ):
                np.maximum.at(max_ends, starts, ends)
                np.minimum.at(earliest_sources, starts, pairs[4, pair_ids])
        unresolved_words = unresolved_words[
            np.maximum.accumulate(max_ends)[unresolved_words] <= unresolved_words
        ]
        pending = pending[targets.stretches_with(unresolved_words)[pending]]
        rank_start = rank_end
        rank_end = rank_end * BATCH_GROWTH_FACTOR
    starts = np.flatnonzero(max_ends)
    spans = targets.located(opened, starts, max_ends[starts])
    return spans.append_column(
        "source_id", source_docs["doc_id"].take(earliest_sources[starts])
    )


def _deduplicate_source_segments(
    targets: "_Stretched", sources: "_Stretched"
) -> np.ndarray:
    """Return the earliest source segment per unresolved signature and content, sorted by signature.

    The content runs from the first to the last token shared with the unresolved segments. The rest
    cannot match, so copies of a passage count as one source even if their surrounding text differs.
    """
    segment_ids = np.flatnonzero(_places(sources.signatures, targets.signatures) >= 0)
    covered_pos = np.flatnonzero(sources.held_tokens(segment_ids))
    shared_pos = covered_pos[
        _places(
            sources.tokens[covered_pos],
            targets.tokens[np.flatnonzero(targets.held_tokens())],
        )
        >= 0
    ]
    first, stop = np.searchsorted(
        shared_pos, [sources.starts[segment_ids], sources.token_ends[segment_ids]]
    )
    segment_ids, first, stop = (
        values[first < stop] for values in (segment_ids, first, stop)
    )
    starts = shared_pos[first]
    lengths = shared_pos[stop - 1] + 1 - shared_pos[first]

    # Hash each content range using two windows of the same power-of-two width that cover it.
    content_hashes = lengths.astype(np.uint64)
    window_hashes = sources.tokens
    width = 1
    while width <= lengths.max(initial=0):
        indices = np.flatnonzero(lengths // width == 1)
        for window_starts in (
            starts[indices],
            starts[indices] + lengths[indices] - width,
        ):
            content_hashes[indices] = arrays.mix64(
                content_hashes[indices] + window_hashes[window_starts]
            )
        window_hashes = arrays.window_hashes(window_hashes, 2 * width, width)
        width = 2 * width
    order = np.lexsort(
        [sources.starts[segment_ids], content_hashes, sources.signatures[segment_ids]]
    )
    segment_ids = segment_ids[order]
    return segment_ids[
        arrays.run_start_mask(sources.signatures[segment_ids], content_hashes[order])
    ]


def _candidate_range_pairs(
    targets: "_Stretched",
    pending: np.ndarray,
    sources: "_Stretched",
    batch: np.ndarray,
    earlier: np.ndarray,
) -> Iterator[np.ndarray]:
    """Pair a block's pending segments with a batch of sources, like `_generate_candidates`.

    Each array has the four rows that `_find_shared_hashes` takes, plus the source's row index.
    """
    batch = batch[np.lexsort([sources.starts[batch], sources.signatures[batch]])]
    first, stop = (
        np.searchsorted(sources.signatures[batch], targets.signatures[pending], side)
        for side in ("left", "right")
    )
    carryover = np.zeros((5, 0), np.int64)
    for segment_slice in arrays.slice_by_size(stop - first, _SLICE_SIZE):
        counts = stop[segment_slice] - first[segment_slice]
        target_indices = pending[segment_slice].repeat(counts)
        source_indices = batch[arrays.concat_ranges(first[segment_slice], counts)]
        is_earlier = (
            sources.rows[source_indices] < earlier[targets.rows[target_indices]]
        )
        target_indices = target_indices[is_earlier]
        source_indices = source_indices[is_earlier]
        matches = [
            targets.starts[target_indices],
            targets.ends[target_indices],
            sources.starts[source_indices],
            sources.ends[source_indices],
        ]
        matches = np.concatenate(
            [carryover, [*matches, sources.rows[source_indices]]], axis=1
        )
        _, pairs = _merge_overlapping_matches(
            matches.take(arrays.stable_argsort(matches[4]), axis=1)
        )
        # The last candidate of each source may continue in the next slice.
        is_last = np.roll(arrays.run_start_mask(pairs[4]), -1)
        carryover = pairs[:, is_last]
        yield pairs[:, ~is_last]
    yield carryover


class _OccurrenceIndex:
    """Maps each item of a sequence to the position of its ``previous`` occurrence, or -1."""

    def __init__(self, previous: np.ndarray):
        self.previous = previous
        self._again = np.flatnonzero(previous >= 0)

    def distinct(
        self, starts: np.ndarray, ends: np.ndarray, since: np.ndarray
    ) -> np.ndarray:
        """Count the items in each range with no previous occurrence at or after ``since``."""
        first, stop = np.searchsorted(self._again, [starts, ends])
        previous = self.previous[self._again[arrays.concat_ranges(first, stop - first)]]
        cumulative_duplicates = arrays.lengths_to_offsets(
            previous >= since.repeat(stop - first)
        )
        return (
            ends
            - starts
            - np.diff(cumulative_duplicates[arrays.lengths_to_offsets(stop - first)])
        )


class _Tokenized:
    """Texts split into ``words``, with the shingle and minimum-length passage hash at each word.

    ``offsets`` are the byte offsets of the texts within their documents.
    """

    def __init__(
        self,
        texts: pa.Array,
        search: PassageSearchConfig,
        offsets: np.ndarray | int = 0,
    ):
        self._search = search
        self.words = Words(pc.ascii_lower(texts))
        self.tokens = arrays.window_hashes(self.words.hashes, search.shingle_words)
        self._origins = self.words.text_starts[:-1] - offsets

    @cached_property
    def passages(self) -> np.ndarray:
        """Hash of the minimum-length passage starting at each word."""
        return arrays.window_hashes(
            self.tokens, self._search.min_words, self._search.shingle_words
        )

    @cached_property
    def repeats(self) -> _OccurrenceIndex:
        """Index of each token's previous occurrence within the same text."""
        tokens = self.own_tokens()
        duplicate_pos = arrays.duplicate_indices(tokens)
        duplicate_pos = duplicate_pos[np.argsort(tokens[duplicate_pos], kind="stable")]
        repeat_indices = np.flatnonzero(~arrays.run_start_mask(tokens[duplicate_pos]))
        previous = np.full(len(tokens), -1)
        previous[duplicate_pos[repeat_indices]] = duplicate_pos[repeat_indices - 1]
        return _OccurrenceIndex(previous)

    def own_tokens(self) -> np.ndarray:
        """Return the tokens salted per text, so that they do not match across texts."""
        salts = arrays.mix64(np.arange(len(self.words.counts), dtype=np.uint64))
        return self.tokens + salts.repeat(self.words.counts)[: len(self.tokens)]

    def located(self, chunk: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray):
        """Convert word ranges to document keys and byte spans."""
        rows = np.searchsorted(self.words.bounds, starts, "right") - 1
        base_offsets = self._origins[rows]
        return pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOC_KEY},
                "start": (self.words.starts[starts] - base_offsets).astype(np.int32),
                "end": (self.words.ends[ends - 1] - base_offsets).astype(np.int32),
            }
        )

    def word_ranges(
        self, rows: np.ndarray, spans: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte spans to word ranges. The inverse of `located`."""
        byte_bounds = [spans.field(name).to_numpy() for name in ("start", "end")]
        return tuple(
            np.searchsorted(self.words.starts, byte_bounds + self._origins[rows])
        )


class _Stretched(_Tokenized):
    """Tokenized excerpts with their segments' ``rows``, ``signatures``, ``starts`` and ``ends``."""

    def __init__(self, chunk: pa.RecordBatch, search: PassageSearchConfig):
        super().__init__(chunk["text"], search, chunk["offset"].to_numpy())
        segments = chunk["stretches"].flatten()
        self.rows = arrays.parent_indices(arrays.list_lengths(chunk["stretches"]))
        self.signatures = segments.field("signature").to_numpy()
        self.starts, self.ends = self.word_ranges(self.rows, segments)
        self.token_ends = self.ends - search.shingle_words + 1

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the given ranges."""
        size = len(self.words.starts) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas)[:-1] > 0

    def held_tokens(self, segment_ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a mask of the words that lie in the given segments and start a shingle."""
        text_ends = np.repeat(self.words.bounds[1:], self.words.counts)
        is_shingle_start = (
            np.arange(len(text_ends)) + self._search.shingle_words <= text_ends
        )
        return (
            self.within(self.starts[segment_ids], self.ends[segment_ids])
            & is_shingle_start
        )

    def listed_words(self, position_lists: pa.Array) -> np.ndarray:
        """Convert per-text lists of word positions to sorted positions across all texts."""
        base_offsets = np.repeat(
            self.words.bounds[:-1], arrays.list_lengths(position_lists)
        )
        return np.sort(base_offsets + position_lists.flatten().to_numpy())

    def stretches_with(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the segments containing any of the ascending word ``positions``."""
        return np.searchsorted(positions, self.starts) < np.searchsorted(
            positions, self.ends
        )


def _build_verification_results(
    spans: pa.RecordBatch,
    source_ids: pa.Array | None,
    unresolved_hashes: pa.Array | None,
):
    for name, column in (("source_id", source_ids), ("unsettled", unresolved_hashes)):
        column = pa.nulls(len(spans), pa.int64()) if column is None else column
        spans = spans.append_column(name, column)
    return spans


def _take_rows(rows: pa.Table, indices: np.ndarray) -> pa.RecordBatch:
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    return pa.record_batch(columns).take(indices)


def _places(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.column_stack([evens, odds]).ravel()
