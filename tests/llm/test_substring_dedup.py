"""Tests that passage deduplication removes all exact duplicates, almost all near duplicates and nothing else."""

import random

import numpy as np
import pytest

from pacehouse.llm import substring_dedup
from pacehouse.llm.queries import repeated_passages
from pacehouse.llm.substring_dedup import (
    PassageSearchConfig,
    compact_windows,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)


def run_substring_dedup(spark, texts, search=None) -> list:
    rows = remove_repeated_passages(
        documents(spark, enumerate(texts)), search
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_compact_windows_cover_each_long_range_once_with_min_rank():
    ranks = np.random.default_rng(0).integers(0, 40, 150).astype(
        np.uint64
    ) << np.uint64(32)
    windows = compact_windows(
        ranks, np.array([0, 90, 95]), np.array([90, 95, 150]), 8
    ).T
    covered_ranges = [
        (start, end, ranks[root])
        for left, root, right in windows
        for start in range(left, root + 1)
        for end in range(max(root + 1, start + 8), right + 1)
    ]
    assert sorted(covered_ranges) == [
        (start, end, ranks[start:end].min())
        for doc_start, doc_end in [(0, 90), (95, 150)]
        for start in range(doc_start, doc_end)
        for end in range(start + 8, doc_end + 1)
    ]


def test_keeps_passage_in_earliest_document(spark):
    passage = generate_text(50, "passage")
    short_passage = generate_text(49, "short")
    mixed_case = passage.replace("a", "A")
    texts = [
        f"A {passage} {generate_text(40, 'gap')} {short_passage} C",
        f"É\n{mixed_case}\tF {short_passage} G",
    ]
    first, second, self_repeating = run_substring_dedup(
        spark, [*texts, f"{generate_text(60, 1)} H {generate_text(60, 1)}"]
    )
    assert (first.kept_text, first.removed_spans, self_repeating.removed_spans) == (
        texts[0],
        [],
        [],
    )
    assert second.kept_text == f"É\n\tF {short_passage} G"
    assert list(map(tuple, second.removed_spans)) == [(3, 3 + len(passage.encode()), 0)]


def test_removes_edited_passages_above_similarity_threshold(spark):
    def make_edited_passage(seed: int, interval: int) -> str:
        passage = words(146, seed)
        passage[interval - 1 :: interval] = ["changed"] * (146 // interval)
        return f"before{interval} {' '.join(passage)} after{interval}"

    sources = [
        f"{generate_text(40, -n)} {generate_text(146, n)} {generate_text(40, n / 7)}"
        for n in range(1, 101)
    ]
    edits = [
        make_edited_passage(n, interval) for interval in (49, 15) for n in range(1, 101)
    ]
    actual = run_substring_dedup(spark, sources + edits)
    assert sum(row.kept_text == "before49  after49" for row in actual[100:200]) >= 95
    assert all(row.kept_text == row.text for row in actual[:100] + actual[200:])


def test_high_recall_on_min_length_passages_with_one_edit(spark):
    sources = [words(50, n) for n in range(2000)]
    edits = [[*source[:25], "changed", *source[26:]] for source in sources]
    actual = run_substring_dedup(spark, map(" ".join, sources + edits))
    assert sum(not row.kept_text for row in actual[2000:]) >= 1975
    assert all(row.kept_text == row.text for row in actual[:2000])


@pytest.mark.parametrize("bands", [1, 3])
def test_finds_exact_duplicates_despite_earlier_signature_collisions(spark, bands):
    rng = random.Random(bands)
    lines = [generate_text(rng.randint(1, 9), n) for n in range(9)]
    texts = [" ".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(150)]
    config = PassageSearchConfig(
        min_words=20, threshold=1, bands=bands, hashes_per_band=1
    )
    masks = brute_force.repeated_passage_masks(list(enumerate(texts)), 20)
    assert sum(map(any, masks.values())) > 30
    for row in run_substring_dedup(spark, texts, config):
        for start, end in brute_force.mask_to_spans(masks[row.doc_id, row.text]):
            assert any(
                span.start <= start and end <= span.end for span in row.removed_spans
            )


@pytest.mark.parametrize("variants", [12, 300])
def test_finds_near_duplicates_despite_earlier_template_variants(spark, variants):
    def make_variant(variant_id: int, *slots: int) -> list[str]:
        return [
            f"slot{variant_id}x{n}" if n in slots else w
            for n, w in enumerate(words(50, "form"))
        ]

    # Variants share only 48 words, below the minimum passage length. Each near duplicate
    # differs from its source by one interior word.
    sources = [" ".join(make_variant(n, 0, 49)) for n in range(variants)]
    near_duplicates = [
        " ".join(make_variant(n, 0, 49, 10 + n % 30)) for n in range(variants)
    ]
    texts = sources + near_duplicates
    shingle_sets = [brute_force.shingles(text) for text in texts]
    expected = {
        duplicate_id: source_id
        for source_id, duplicate_id in brute_force.links(shingle_sets)
        if set(brute_force.word_ngrams(texts[duplicate_id], 5)[::45])
        <= shingle_sets[source_id]
    }
    assert len(expected) == variants
    # Use enough hashes that every near duplicate shares a signature with its source.
    actual = run_substring_dedup(
        spark, texts, PassageSearchConfig(bands=8, hashes_per_band=1)
    )
    source_by_removed_id = {
        row.doc_id: row.removed_spans[0].source_id
        for row in actual
        if not row.kept_text
    }
    assert source_by_removed_id == expected
    assert all(row.kept_text == row.text for row in actual[:variants])


def below_threshold_variants(count: int) -> list[str]:
    """Generate variants of one passage with a pairwise Jaccard similarity of 40/52."""
    template = words(50, "form")
    return [
        " ".join([*template[:24], f"left{n}", f"right{n}", *template[26:]])
        for n in range(count)
    ]


def test_below_threshold_cluster_avoids_pairwise_join(spark, monkeypatch):
    original_lookup = substring_dedup.lookup
    row_counts = []

    def lookup_spy(*args):
        joined = original_lookup(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(substring_dedup, "lookup", lookup_spy)
    assert all(
        row.kept_text == row.text
        for row in run_substring_dedup(spark, below_threshold_variants(300))
    )
    assert max(row_counts) <= 300 * PassageSearchConfig().bands


def test_matches_duplicate_to_source_in_any_block_of_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 10_000)
    sources = below_threshold_variants(25)
    near_duplicates = [
        " ".join([*text.split()[:10], "changed", *text.split()[11:]])
        for text in sources
    ]
    actual = run_substring_dedup(
        spark,
        sources + near_duplicates,
        PassageSearchConfig(bands=8, hashes_per_band=1),
    )
    assert [row.kept_text for row in actual] == sources + [""] * 25
    assert [row.removed_spans[0].source_id for row in actual[25:]] == list(range(25))


def test_edge_case_rows(spark):
    masks = brute_force.repeated_passage_masks(edge_case_rows())
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert len(actual) == len(edge_case_rows())
    for row in actual:
        text = row.text or ""
        assert row.kept_text.encode() == brute_force.remove_masked_bytes(
            text, masks[row.doc_id, text]
        )


def test_long_source_is_not_copied_per_candidate(spark, tmp_path):
    text = "ab " * 200_000
    documents(spark, [(1, text), (2, text)]).write.parquet(str(tmp_path / "docs"))
    actual = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "docs"))
    ).collect()
    assert {row.doc_id: row.kept_text for row in actual} == {1: text, 2: " "}


def test_empty_table(spark):
    assert run_substring_dedup(spark, []) == []


def test_query_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    removed_counts = {
        row.doc_id: row.n_removed
        for row in repeated_passages(spark, sample_dir).collect()
    }
    exact_masks, shingle_masks = (
        brute_force.repeated_passage_masks(read_sample_rows(sample_dir), n)
        for n in (50, 5)
    )
    for doc, mask in exact_masks.items():
        # At least 80% of a removed passage's shingles come from an earlier document.
        assert sum(mask) <= removed_counts[doc[0]] <= sum(shingle_masks[doc]) / 0.8
