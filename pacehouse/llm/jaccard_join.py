"""Exact Jaccard similarity join on word n-grams using vertical partitioning (Rong et al., ICDE 2017).

Shingles are range-partitioned into *fragments* by their 64-bit hashes. Two sets can only overlap
within the same fragment, so the overlap is computed per fragment and summed per pair. Candidate
pairs are pruned with filters that introduce no false negatives:

1. A document cannot match if too many shingles in its leading fragments are unique to it. This
   prunes most documents before their remaining shingles are shuffled.
2. Identical sets are deduplicated before the join.
3. Prefix and positional filtering: similar sets must share one of their rarest shingles, with
   enough shingles remaining after it in both.
4. When grouping, pairs that are already connected are skipped. A few *hub* sets per shingle are
   compared first, so a large cluster of near-duplicates costs about one comparison per member.

Shingles are compared by hash, so two distinct shingles collide with probability 2^-64.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    flatten,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Corpus,
    exclude_documents,
    find_duplicates,
)
from pacehouse.llm.scratch import Materializer, scratch, stored
from pacehouse.llm.words import SHINGLE_WORDS, Words
from pacehouse.operators.components import connected_components
from pacehouse.operators.joins import lookup, union_by_name

JACCARD_THRESHOLD = 0.8
NUM_FRAGMENTS = 10
# The leading fragments cover this multiple of the fraction of shingles that a match may be missing.
LEADING_MARGIN = Fraction(3, 2)
HUB_GROWTH_FACTOR = 32


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of distinct shingles; a document shorter than one shingle uses all its words as a single shingle.
    Two documents match if their Jaccard similarity is at least the threshold. The component id is
    the minimum id in the document's connected component, and is null only if all those ids are null.

    Null texts and texts without words have an empty set and match nothing. Rows with the same id
    and text are returned once. See `corpus` for other edge cases.
    """
    groups = _assign_components(Corpus(docs), threshold, shingle_words)
    return groups.select(
        "doc_id", "n_shingles", col("least.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the minimum id in each `group_near_duplicates` group, with all columns."""
    corpus = Corpus(docs)
    groups = _assign_components(corpus, threshold, shingle_words)
    return corpus.without(groups.filter(col("least") != struct(*DOC_KEY)))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs that define the `group_near_duplicates` groups.

    Use this only when the number of pairs is known to be manageable. Documents with identical sets
    are represented by their minimum id. The first DataFrame has one row per matching pair of
    representatives: ``left_id``, ``right_id`` and ``similarity``. The second maps each ``doc_id``
    to its ``representative_id``.
    """
    with scratch() as materialize:
        join = _SetJoin.of(Corpus(docs).texts, threshold, shingle_words, materialize)
        postings = join.postings.withColumn("component", col("set_id"))
        edges = join.links(_generate_candidate_pairs(postings, postings))
        for side in ("left", "right"):
            ids = join.sets.selectExpr(
                f"set_id AS {side}_set", f"least.doc_id AS {side}_id"
            )
            edges = lookup(edges, ids, [f"{side}_set"])
        pair_ids = sort_array(array("left_id", "right_id"))
        pairs = edges.select(
            pair_ids[0].alias("left_id"), pair_ids[1].alias("right_id"), "similarity"
        )
        members = join.documents(join.sets.select("digest", "least"))
        return stored(pairs), stored(
            members.selectExpr("doc_id", "least.doc_id representative_id")
        )


@dataclass(frozen=True)
class _SetJoin:
    """Materialized intermediate tables for a set similarity join."""

    threshold: Fraction
    # One row per document: its key, set ``size`` and set ``digest`` (null if pruned as unmatchable).
    members: DataFrame
    # One row per distinct set: ``set_id``, ``digest``, ``size``, ``segments`` and ``least``, the
    # minimum document key.
    sets: DataFrame
    # Inverted index of each set's rarest shingles, built by `_prefix_postings`.
    postings: DataFrame

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        threshold: float,
        shingle_words: int,
        materialize: Materializer,
    ) -> "_SetJoin":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("the threshold must be in (0, 1], and shingles need words")
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        unmatchable = materialize(
            _find_unmatchable_documents(
                _shingle_sets(texts, shingle_words), exact_threshold
            )
        )
        candidate_texts = exclude_documents(texts, unmatchable)
        with scratch() as materialize_temp:
            candidate_sets = materialize_temp(
                _shingle_sets(candidate_texts, shingle_words)
            )
            members = materialize(
                union_by_name(candidate_sets.drop("segments"), unmatchable)
            )
            sets = materialize(_deduplicate_sets(candidate_sets.filter("size > 0")))
        return cls(
            exact_threshold,
            members,
            sets,
            materialize(_prefix_postings(sets, exact_threshold)),
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the (``left_set``, ``right_set``) pairs whose ``similarity`` meets the threshold."""

        def explode_segments(side: str) -> DataFrame:
            return self.sets.select(
                col("set_id").alias(f"{side}_set"),
                col("size").alias(f"{side}_size"),
                posexplode("segments").alias("fragment", side),
            ).filter(size(side) > 0)

        with_left = lookup(pairs, explode_segments("left"), ["left_set"], "inner")
        joined = lookup(
            with_left, explode_segments("right"), ["right_set", "fragment"], "inner"
        )
        overlap = F.sum(size(array_intersect("left", "right")))
        union_size = F.max("left_size") + F.max("right_size") - overlap
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            joined.groupBy("left_set", "right_set")
            .agg(overlap.alias("overlap"), union_size.alias("total"))
            .filter(f"overlap * {denominator} >= total * {numerator}")
            .selectExpr("left_set", "right_set", "overlap / total AS similarity")
        )

    def documents(self, representatives: DataFrame) -> DataFrame:
        """Return each document with its set's representative (``least``), defaulting to itself."""
        representative = coalesce("least", struct(*DOC_KEY)).alias("least")
        joined = lookup(
            self.members.filter("digest IS NOT NULL"), representatives, ["digest"]
        )
        all_docs = union_by_name(joined, self.members.filter("digest IS NULL"))
        return all_docs.select(
            *DOC_KEY, col("size").alias("n_shingles"), representative
        )


def _assign_components(
    corpus: Corpus, threshold: float, shingle_words: int
) -> DataFrame:
    with scratch() as materialize:
        join = _SetJoin.of(corpus.texts, threshold, shingle_words, materialize)
        sets = join.sets.selectExpr("digest", "least", "set_id AS component")
        for merges in _run_merge_rounds(join, materialize):
            sets = _relabel_components(sets, merges)
        min_keys = sets.groupBy("component").agg(_min_document_key(col("least")))
        representatives = lookup(sets.drop("least"), min_keys, ["component"]).drop(
            "component"
        )
        return stored(join.documents(representatives))


def _run_merge_rounds(join: _SetJoin, materialize: Materializer) -> list[DataFrame]:
    """Merge components iteratively, returning each round's ``node`` to ``root`` mapping.

    Each round compares a few hubs per shingle with that shingle's sets in other components, then
    removes the hubs from its posting list. A shingle is resolved once its remaining sets are all in
    one component. The hub count grows until no postings remain, so every candidate pair is either
    verified or already connected.
    """
    postings = join.postings.withColumn("component", col("set_id"))
    rounds, hub_count = [], 1
    while not (postings := materialize(_unresolved_postings(postings))).isEmpty():
        # Sets with the fewest rare shingles are the most likely to match all the others.
        hub_window = Window.partitionBy("shingle").orderBy(
            col("size") - col("reach"), "set_id"
        )
        ranked = postings.filter("is_outsider").withColumn(
            "place", row_number().over(hub_window)
        )
        hubs = ranked.filter(col("place") <= hub_count)
        pairs = materialize(_generate_candidate_pairs(postings, hubs))
        edges = lookup(join.links(pairs), pairs, ["left_set", "right_set"])
        rounds.append(
            connected_components(materialize(edges.select("left_part", "right_part")))
        )

        unresolved = postings.filter(col("outsiders") > hub_count)
        join_keys = ["shingle", "set_id"]
        remaining = lookup(unresolved, hubs.select(*join_keys), join_keys, "left_anti")
        postings = _relabel_components(
            remaining.drop("outsiders", "is_outsider"), rounds[-1]
        )
        hub_count *= HUB_GROWTH_FACTOR
    return rounds


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that could still connect two components.

    ``outsiders`` is the number of postings for the shingle that are outside its largest component.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        when(F.max("sets") > 1, max_by("component", "sets")).alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    return (
        lookup(postings, shingle_stats.filter("outsiders > 0"), ["shingle"], "inner")
        .filter("least_size <= reach AND size <= most_reach")
        .selectExpr(
            *postings.columns, "outsiders", "NOT component <=> largest AS is_outsider"
        )
    )


def _generate_candidate_pairs(postings: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair hubs with sets in other components that share a shingle and satisfy the size bounds."""
    set_info = struct("set_id", "component", "size", "reach")
    return (
        lookup(
            postings.select("shingle", set_info.alias("one")),
            hubs.select("shingle", set_info.alias("hub")),
            ["shingle"],
            "inner",
        )
        .filter(
            "one.component != hub.component AND one.size <= hub.reach AND hub.size <= one.reach"
        )
        .selectExpr(
            "least(one.set_id, hub.set_id) AS left_set",
            "greatest(one.set_id, hub.set_id) AS right_set",
            "least(one.component, hub.component) AS left_part",
            "greatest(one.component, hub.component) AS right_part",
        )
        .distinct()
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = lookup(df, merges.withColumnRenamed("node", "component"), ["component"])
    return merged.withColumn("component", coalesce("root", "component")).drop("root")


def _find_unmatchable_documents(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents with too many unshared shingles to meet the threshold with any other."""
    num_leading = math.ceil(NUM_FRAGMENTS * LEADING_MARGIN * (1 - threshold)) or 1
    shingle = explode(flatten(F.slice("segments", 1, num_leading))).alias("shingle")
    doc_aggs = [F.max(name).alias(name) for name in (*DOC_KEY, "size")]
    by_shingle = sets.select(*DOC_KEY, "size", shingle).groupBy("shingle")
    unshared = by_shingle.agg(count("*").alias("holders"), *doc_aggs).filter(
        "holders = 1"
    )
    numerator, denominator = threshold.as_integer_ratio()
    counts = unshared.groupBy(*DOC_KEY, "size").count()
    return counts.filter(f"(size - count) * {denominator} < size * {numerator}").drop(
        "count"
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets by digest and assign ids, sorting first so task retries give the same ids."""
    set_aggs = [first(name).alias(name) for name in ("size", "segments")]
    distinct_sets = sets.groupBy("digest").agg(
        _min_document_key(struct(*DOC_KEY)), *set_aggs
    )
    sorted_sets = distinct_sets.sortWithinPartitions("digest")
    return sorted_sets.withColumn("set_id", monotonically_increasing_id())


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest one shared with a match.

    The overlap is at most the number of shingles from that position onward, which gives an upper
    bound (``reach``) on the size of a matching set.
    """
    shingles = sets.select(
        "set_id", "size", explode(flatten("segments")).alias("shingle")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("occurrences"), "shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_size_expr = (
        f"remaining * {numerator + denominator} DIV {numerator} - size AS reach"
    )
    return (
        find_duplicates(shingles, "shingle")
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .filter(f"remaining * {denominator} >= size * {numerator}")
        .selectExpr("shingle", "set_id", "size", max_size_expr)
    )


def _min_document_key(doc_key: Column) -> Column:
    """Aggregate to the document key with the minimum id, ordering null ids last."""
    return min_by(doc_key, struct(doc_key["doc_id"].isNull(), doc_key)).alias("least")


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Build each document's shingle set: ``size``, ``digest`` and ``segments`` (one per fragment)."""

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in arrays.chunk_by_text_size(batches):
            hashes, offsets = Words(pc.ascii_lower(chunk["text"])).shingles(
                shingle_words
            )
            for start, end in pairwise(offsets.tolist()):
                hashes[start:end].sort()
            rows = arrays.parent_indices(np.diff(offsets))
            is_first = arrays.run_start_mask(rows, hashes)
            rows, hashes = rows[is_first], hashes[is_first]

            fragments = (hashes >> np.uint64(32)).view(np.int64) * NUM_FRAGMENTS >> 32
            lengths = np.bincount(
                rows * NUM_FRAGMENTS + fragments, minlength=len(chunk) * NUM_FRAGMENTS
            )
            offsets = arrays.lengths_to_offsets(lengths)
            segments = arrays.to_list_array(hashes.view(np.int64), offsets)
            doc_sets = np.split(hashes, offsets[NUM_FRAGMENTS:-1:NUM_FRAGMENTS])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOC_KEY},
                    "size": np.diff(offsets[::NUM_FRAGMENTS]),
                    "digest": [
                        hashlib.sha256(doc_set).digest() for doc_set in doc_sets
                    ],
                    "segments": arrays.to_list_array(
                        segments, np.arange(len(chunk) + 1) * NUM_FRAGMENTS
                    ),
                }
            )

    schema = (
        f"{DOC_KEY_SCHEMA}, size bigint, digest binary, segments array<array<bigint>>"
    )
    return texts.mapInArrow(shingle_batches, schema)
