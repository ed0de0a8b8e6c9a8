"""Tests that top-k search terminates early and still matches brute-force scoring."""

import math

import numpy as np
from pyspark.sql.functions import avg, lit, size

from pacehouse.llm import top_k
from pacehouse.llm.pivots import PivotTable
from pacehouse.llm.queries import nearest_embeddings
from pacehouse.llm.top_k import quantize_embeddings, top_inner_products
from tests.llm.samples import table
from tests.support.compare import assert_same_rows, run_specification, values


def search(spark, rows, k):
    embeddings = table(spark, rows, "vec_id bigint, embedding array<float>")
    conflicting_columns = {
        name: lit(0) for name in ("vector", "score", "rank", "distances")
    }
    vectors = quantize_embeddings(embeddings.withColumns(conflicting_columns), scale=1)
    results = top_inner_products(vectors, vectors, k)
    return values(results, "query_id", "rank", "vec_id", "score")


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = enumerate((vectors @ vectors[query_id]).tolist())
    return sorted(
        (hit for hit in scores if hit[0] != query_id), key=lambda hit: -hit[1]
    )[:k]


def test_multiple_blocks_with_ties_and_a_hot_vector(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_PER_GROUP", 200)
    monkeypatch.setattr(top_k, "BLOCKS_PER_GROUP", 1)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 150)
    vectors = np.random.default_rng(0).integers(-4, 5, (600, 3))
    vectors[::3] = vectors[1]
    assert search(spark, enumerate(vectors.tolist()), 4) == [
        (query_id, rank, *hit)
        for query_id in range(len(vectors))
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 4), 1)
    ]


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 100, (20, 16))
    vectors = (np.tile(centroids, (200, 1)) + rng.normal(0, 5, (4000, 16))).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    candidates = PivotTable(np.arange(4000), vectors, distances)
    for query_id in range(20):
        top_hits = candidates.best(query_id, vectors[query_id], distances[query_id], 5)
        assert list(map(tuple, top_hits.T.tolist())) == brute_force_top_k(
            vectors, query_id, 5
        )
    assert candidates.scored < 0.1 * 20 * len(vectors)


def test_clustered_queries_probe_few_blocks(spark, monkeypatch):
    probed_fractions = []
    original_visited = top_k._visited

    def visited_spy(visits, candidates, *args):
        num_blocks = candidates.select("block").distinct().count()
        probed_fractions.append(visits.agg(avg(size("blocks"))).first()[0] / num_blocks)
        return original_visited(visits, candidates, *args)

    monkeypatch.setattr(top_k, "_visited", visited_spy)
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 40)
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(0, 1, (10, 16)), (200, 1)) + rng.normal(
        0, 0.05, (2000, 16)
    )
    vectors = (256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    assert search(spark, enumerate(vectors.tolist()), 3) == [
        (query_id, rank, *hit)
        for query_id in range(len(vectors))
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 3), 1)
    ]
    assert probed_fractions[0] < 0.2


def test_duplicate_vectors_match_lowest_ids_excluding_self(spark):
    actual = search(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(50)], 2)
    assert [hit[2] for hit in actual] == [1, 2, 0, 2] + [0, 1] * 48


def test_separate_query_and_candidate_tables(spark):
    queries, candidates, empty_df = (
        table(spark, rows, "vec_id bigint, vector array<bigint>")
        for rows in (
            [(7, [-1, -1, 5]), (1, [1])],
            [(1, [9]), (2, [1, 1]), (3, [4])],
            [],
        )
    )
    actual = top_inner_products(queries, candidates, 1, pivots=1)
    assert values(actual, *actual.columns) == [(1, 1, 3, 4), (7, 1, 2, -2)]
    assert top_inner_products(queries, empty_df, 1).isEmpty()
    assert top_inner_products(empty_df, candidates, 1).isEmpty()


def test_edge_case_rows(spark):
    invalid_embeddings = [None, [1, None], [math.nan, 1], [math.inf, 1], [3e38, 1]]
    rows = [
        (1, [2.9, -0.5]),
        (1, [2.9, -0.5]),
        (2, [1]),
        (2, [3]),
        (3, []),
        (None, [9, 9]),
    ]
    assert search(spark, rows + list(enumerate(invalid_embeddings, 10)), 5) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
        (2, 1, 1, 6),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2.0**30, 1]), (2, [2.0**30, 2]), (3, [2.0**30, 3])]
    assert search(spark, rows, 1)[0] == (1, 1, 3, 2**60 + 3)


def test_empty_or_single_row_table_returns_no_results(spark):
    assert search(spark, [], 5) == search(spark, [(1, [1.0])], 5) == []


def test_query_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    assert_same_rows(
        nearest_embeddings(spark, sample_dir),
        run_specification(sample_dir, "nearest_embeddings"),
    )
