"""Tests that the Jaccard join finds the same groups and pairs as a brute-force comparison."""

import random
from collections import Counter

import pytest

from pacehouse.llm import jaccard_join
from pacehouse.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from pacehouse.llm.queries import near_duplicate_components
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support.compare import values


def assert_matches_brute_force(groups, rows, **similarity_options):
    expected = brute_force.near_duplicate_groups(rows, **similarity_options)
    assert Counter(map(tuple, groups.collect())) == Counter(expected)


def generate_near_duplicates() -> list:
    """Generate clusters by editing earlier texts, with many pairs near the similarity threshold."""
    rng = random.Random(3)
    texts = [generate_text(60 + 20 * n, n) for n in range(5)]
    for seed in range(200):
        text = edited(rng.choice(texts), rng.randint(0, 3), seed)
        texts.append(" ".join(text.split()[rng.randint(0, 2) :]))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    word_counts = {4: 104, 3: 84, 2: 68, 1: 55}
    rows = [
        (doc_id, " ".join(words(104, 0)[:count]))
        for doc_id, count in word_counts.items()
    ]
    groups = group_near_duplicates(documents(spark, rows))
    assert values(groups, *groups.columns) == [
        (1, 51, 1),
        (2, 64, 2),
        (3, 80, 2),
        (4, 100, 2),
    ]


def test_groups_incrementally_edited_documents(spark):
    rows = generate_near_duplicates()
    assert_matches_brute_force(group_near_duplicates(documents(spark, rows)), rows)


@pytest.mark.parametrize("percent", [65, 100])
def test_small_sets_of_frequent_words(spark, percent):
    rng = random.Random(percent)
    vocabulary = words(22, "common")
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 11)))) for n in range(400)
    ]
    groups = group_near_duplicates(
        documents(spark, rows), percent / 100, shingle_words=1
    )
    assert_matches_brute_force(groups, rows, percent=percent, width=1)


def test_candidate_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._SetJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._SetJoin, "links", links_spy)
    rows = [(n, edited(generate_text(200, "crowd"), 1 + n % 2, n)) for n in range(1500)]
    assert set(
        values(group_near_duplicates(documents(spark, rows)), "component_id")
    ) == {0}
    assert sum(pair_counts) < 5 * len(rows)


def test_pairs_and_membership_cover_all_similar_documents(spark):
    rows = generate_near_duplicates()
    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    representative_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs, members = find_similar_pairs(documents(spark, rows))
    assert values(members, "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )
    assert values(pairs, "left_id", "right_id", "similarity") == [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in brute_force.links(shingle_sets)
        if representative_ids[left] == left and representative_ids[right] == right
    ]


def test_edge_case_rows(spark):
    assert_matches_brute_force(
        group_near_duplicates(
            with_conflicting_columns(documents(spark, edge_case_rows()))
        ),
        edge_case_rows(),
    )


def test_keeps_one_full_row_per_group(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "A b"),
        (None, "a  b"),
        (3, "a B"),
        (4, ""),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, values(deduplicated, "doc_id")) == (
        docs.columns,
        [2, 4, 5],
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_matches_brute_force(
        near_duplicate_components(spark, sample_dir), read_sample_rows(sample_dir)
    )
