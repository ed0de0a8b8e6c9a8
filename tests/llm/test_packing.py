"""Tests that sequence packing places every token exactly once with little padding."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from pacehouse.llm import bpe, packing
from pacehouse.llm.packing import split_into_pieces, pack_pieces, build_sequences
from pacehouse.llm.packing_plan import least_squares_repeats, plan_sequences
from pacehouse.llm.queries import packed_pieces, build_packing_manifest
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    read_sample_rows,
    table,
)


@pytest.fixture(scope="module")
def ids_of():
    path = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    reference = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def checked_fill_ratio(pieces: list, window: int) -> float:
    """Validate the sequence layout and return the fraction of capacity filled with tokens."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= window
    return sum(piece.length for piece in pieces) / (len(spans_by_sequence) * window)


def test_least_squares_satisfies_feasible_demand():
    combinations = np.array([[4, 0, 0], [3, 1, 0], [2, 2, 0], [2, 1, 1]])
    repeats = least_squares_repeats(combinations, np.array([0.0, 500, 700, 300, 0]))
    assert repeats == pytest.approx({1: 300, 2: 300, 3: 100})


def test_plan_is_optimal_where_greedy_packing_is_not():
    plan = plan_sequences({4: 1000, 3: 2000}, 10)
    assert plan == {(4, 3, 3): 1000}


@pytest.mark.parametrize("window", [1, 100, 1001, 2048])
@pytest.mark.parametrize("times", [1, 10**7])
def test_plan_covers_entire_histogram(window, times):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(window / 4), 1, 5000).astype(int)
        % window
    )
    histogram = {
        length + 1: count * times for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, window)
    planned_counts = Counter()
    for combination, count in plan.items():
        assert sum(combination) <= window and count > 0
        for length in combination:
            planned_counts[length] += count
    assert planned_counts == histogram
    assert (
        sum(length * count for length, count in planned_counts.items())
        > 0.985 * plan.total() * window
    )


def test_packs_skewed_lengths_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 20)
    rows = [(n, 1 + n % 60, None, "x") for n in range(1000)] + [(7, 3, 1, "y")] * 800
    pieces = table(spark, rows, "number int, length int, offset int, shard string")
    packed = pack_pieces(pieces, 64).collect()
    assert Counter(row[:3] for row in packed) == Counter(
        (n, length, shard) for n, length, _, shard in rows
    )
    assert checked_fill_ratio(packed, 64) > 0.98


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_pieces(table(spark, [(length,)], "length int"), 64)


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        bpe.Tokenizer(),
        1,
        500,
    )
    actual = Counter()
    for sequence in build_sequences(
        pack_pieces(pieces, 500), pad_id=7, window=500
    ).collect():
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        padding = 0 if sequence.length.bit_count() == 1 else 500 - sequence.length
        assert tokens[sequence.length :] == [7] * padding
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, *tokens[offset : offset + length]] += 1
    encoded = [(doc_id, ids_of(text)) for doc_id, text in edge_case_rows()]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 500])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 500)
    )


def test_empty_table(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, data_dir, ids_of):
    sample_dir = data_dir / "sf0.01"
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert checked_fill_ratio(pieces, 2048) > 0.99
