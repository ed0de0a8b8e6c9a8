"""Tests that radix sort deduplication matches a brute-force lookup of all earlier byte windows."""

import hashlib
import random

import pytest

from pacehouse.llm import suffix_dedup
from pacehouse.llm.queries import repeated_bytes
from pacehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.compare import values
from tests.support.settings import settings


def assert_matches_brute_force(docs, rows, width=100):
    masks = brute_force.repeated_byte_masks(rows, width)
    actual = remove_repeated_bytes(docs, width).collect()
    assert len(actual) == len(rows)
    for row in actual:
        mask = masks[row.doc_id, row.text or ""]
        assert list(map(tuple, row.removed_spans)) == brute_force.mask_to_spans(mask)
        assert row.kept_bytes == brute_force.remove_masked_bytes(row.text or "", mask)


def test_removes_repeated_bytes(spark):
    rows = [
        (2, "xabcdy"),
        (1, "abcd"),
        (3, "zzzzz"),
        (4, "ab"),
        (5, "cd"),
        (6, "qrä"),
        (7, "qrö"),
    ]
    actual = values(
        remove_repeated_bytes(documents(spark, rows), 3), "doc_id", "kept_bytes"
    )
    expected = [b"abcd", b"xy", b"z", b"ab", b"cd", "qrä".encode(), b"\xb6"]
    assert actual == list(enumerate(expected, 1))


@pytest.mark.parametrize("width", [1, 9, 30])
def test_repetitive_texts_with_small_buckets_and_batches(spark, monkeypatch, width):
    limits = {"STRETCHES_PER_BUCKET": 5, "SCAN_WINDOWS": 333, "SORT_BYTES": 500}
    for name, limit in limits.items():
        monkeypatch.setattr(suffix_dedup, name, limit)
    rng = random.Random(width)
    fragments = [
        "a" * 17,
        "ab" * 9,
        "é",
        "\0" * 5,
        generate_text(4, 1),
        generate_text(9, 2),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(60)
    ]
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_brute_force(documents(spark, rows), rows, width)


def test_shared_boilerplate_and_large_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "STRETCHES_PER_BUCKET", 40)
    boilerplate = generate_text(30, "common")
    source_text = generate_text(80, "copied")
    rows = [
        (n, f"{generate_text(20, n)} {boilerplate} {generate_text(20, -n)}")
        for n in range(1, 200)
    ]
    rows += [(n, edited(source_text, n % 3, n)) for n in range(200, 400)]
    assert_matches_brute_force(documents(spark, rows), rows)


def test_edge_case_rows(spark):
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, edge_case_rows())), edge_case_rows()
    )


def test_empty_table(spark):
    assert_matches_brute_force(documents(spark, []), [])


def test_query_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"

    def summarize_removal(text, mask):
        digest = hashlib.sha256(brute_force.remove_masked_bytes(text, mask)).hexdigest()
        return len(mask), sum(mask), len(brute_force.mask_to_spans(mask)), digest

    masks = brute_force.repeated_byte_masks(read_sample_rows(sample_dir))
    expected = [
        (doc_id, *summarize_removal(text, mask))
        for (doc_id, text), mask in masks.items()
    ]
    assert sorted(map(tuple, repeated_bytes(spark, sample_dir).collect())) == expected
