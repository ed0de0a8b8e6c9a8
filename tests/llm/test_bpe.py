"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from pacehouse.llm import arrays, bpe, merges
from pacehouse.llm.queries import token_digests
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import values

# Synthetic fragments whose combinations cover every pair of adjacent character classes.
FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u1680\u180e\u2003\u200b\u3000\x00\x7f",
    *"aZéÉß×÷İıſǅΣςЖё日の한\u1100\u1161\u0301\u0338😀²٣1.<=|'’_",
    *[
        "'s",
        "'LL",
        "'re",
        "the",
        " The",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def tokenizer_file(name: str = bpe.DEFAULT_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[bpe.DEFAULT_FILE, "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_file(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    ids = arrays.to_list_array(*tokenizer.encode(pa.array(texts)))
    results = zip(
        texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True
    )
    for text, actual_ids, decoded in results:
        assert (
            actual_ids == reference.encode(text, add_special_tokens=False).ids
        ), ascii(text)
        assert decoded == reference.decode(actual_ids, skip_special_tokens=False)


def test_matches_reference_on_random_fragments(both):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_low_code_points(both):
    assert_tokenizers_match(
        both, [f"{chr(code)} a{chr(code)}. \n{chr(code)}b" for code in range(0x3100)]
    )


def test_matches_reference_near_and_above_short_word_limit(both):
    lengths = [merges.SHORT_WORD_BYTES + delta for delta in (-1, 0, 1, 20_000)]
    letters = generate_text(9000, 5).replace(" ", "")
    assert_tokenizers_match(
        both, [text[:n] for n in lengths for text in ("a" * n, "!?" * n, letters)]
    )


def test_edge_case_rows(spark, both):
    tokenizer, reference = both
    actual = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, edge_case_rows())), tokenizer
        ),
        tokenizer,
    ).collect()
    encoded = [
        (doc_id, reference.encode(text or "").ids) for doc_id, text in edge_case_rows()
    ]
    expected = [(doc_id, *ids, reference.decode(ids, False)) for doc_id, ids in encoded]
    assert Counter((row.doc_id, *row.ids, row.text) for row in actual) == Counter(
        expected
    )


def test_byte_level_vocabulary_round_trips():
    tokenizer = bpe.Tokenizer(tokenizer_file("byte_bpe_50k.json"))
    texts = pa.array([text or "" for _, text in edge_case_rows()])
    assert tokenizer.decode(arrays.to_list_array(*tokenizer.encode(texts))) == texts


def test_encode_replaces_invalid_utf8(spark, both):
    # Deliberately truncated in the middle of a multibyte character.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61C3') AS text")
    assert values(bpe.encode(docs, both[0]), "ids") == [both[1].encode("a\ufffd").ids]


def test_decode_skips_null_and_out_of_range_ids(spark, both):
    tokenizer, reference = both
    rows = [(1, None), (2, [None, -1, 70, 10**6, 10**12, 127])]
    decoded = bpe.decode(
        table(spark, rows, "doc_id bigint, ids array<bigint>"), tokenizer
    )
    assert values(decoded, "doc_id", "text") == [
        (1, ""),
        (2, reference.decode([70, 127])),
    ]


def test_empty_table_and_empty_texts(spark, both):
    assert bpe.decode(bpe.encode(documents(spark, []), both[0]), both[0]).isEmpty()
    assert_tokenizers_match(both, ["", ""])


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(tokenizer_file().read_text("utf-8")) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer(tmp_path / "other.json")


def test_query_on_sample_data(spark, data_dir):
    reference = tokenizers.Tokenizer.from_file(str(tokenizer_file()))
    sample_dir = data_dir / "sf0.01"

    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == sorted(
        expected
    )
