"""Tests for exact deduplication: block IDs match if and only if the texts match."""

import hashlib
import random
from collections import Counter

import pytest

from pacehouse.llm import exact_dedup
from pacehouse.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from pacehouse.llm.queries import exact_copy_groups
from tests.llm.brute_force import sorted_distinct_docs
from tests.llm.samples import with_conflicting_columns, documents, edge_case_rows
from tests.support.compare import assert_same_rows, run_specification


def reference_dedup(rows) -> Counter:
    def build_expected_row(doc_id, text):
        ids = [other_id for other_id, other_text in rows if (other_text or "") == text]
        keep_id = max(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        return doc_id, keep_id, len(ids), doc_id == keep_id, digest

    return Counter(build_expected_row(*doc) for doc in sorted_distinct_docs(rows))


@pytest.mark.parametrize("frequent_symbols", [3, 1000])
def test_small_blocks_across_multiple_levels(spark, monkeypatch, frequent_symbols):
    monkeypatch.setattr(exact_dedup, "BLOCKS_PER_PAGE", 3)
    monkeypatch.setattr(exact_dedup, "FREQUENT_COPIES", 10)
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT_SYMBOLS", frequent_symbols)
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("aé\0", [8, 1, 1], k=n % 21))) for n in range(600)]
    actual = group_exact_duplicates(documents(spark, rows), block_bytes=2).collect()
    assert Counter(map(tuple, actual)) == reference_dedup(rows)


def test_edge_case_rows(spark):
    actual = group_exact_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert Counter(map(tuple, actual)) == reference_dedup(edge_case_rows())


def test_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (2, "A"),
        (None, "b"),
        (4, ""),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], *rows[4:6], rows[7]]
    )


def test_empty_table(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert_same_rows(
        exact_copy_groups(spark, sample_dir),
        run_specification(sample_dir, "exact_copy_groups"),
    )
