"""Tests that each pipeline stage drops only the content it targets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pacehouse.llm.bpe import Tokenizer
from pacehouse.llm.packing import build_sequences
from pacehouse.llm.scratch import stored
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    table,
)
from tests.llm.test_toxicity import ROWS
from tests.support.compare import values

PASSAGE = generate_text(60, "passage")
ORIGINAL = generate_text(200, "original")
OWN = generate_text(90, "own")
INJECTED_ROWS = [
    (5001, ORIGINAL),
    (5002, ORIGINAL),
    (5003, edited(ORIGINAL, 2, 0)),
    (5004, f"{generate_text(90, 'host')} {PASSAGE}"),
    (5005, f"{OWN} {PASSAGE}"),
    (5006, f"{PASSAGE}\n"),
]


def write_source(spark, source_dir, rows) -> str:
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    docs.write.parquet(f"{source_dir}/documents.parquet")
    labels = table(
        spark, [(n, int(n % 8 == 0)) for n in range(100, 900)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    source_dir = write_source(spark, tmp_path, ROWS + INJECTED_ROWS)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_output = stored(stage(spark, docs, source_dir))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            set(values(docs, "doc_id")) - set(values(stage_output, "doc_id"))
        )
        docs = stage_output
    assert len(dropped_ids[0] ^ set(range(0, len(ROWS), 8))) <= 4
    assert dropped_ids[1:] == [{5001}, {5003}, {5006}]

    expected_texts = dict(ROWS + INJECTED_ROWS) | {5005: f"{OWN} "}
    for doc_id, text, n_chars in values(docs, "doc_id", "text", "n_chars"):
        assert (text, n_chars) == (expected_texts[doc_id], len(text))
    packed = corpus_pipeline.run(spark, source_dir)
    assert values(packed.filter("start = 0"), "doc_id") == values(docs, "doc_id")

    (training_tokens,) = (
        np.frombuffer(sequence.tokens, "<u4")[piece.offset :][: piece.length].tolist()
        for sequence in build_sequences(packed, pad_id=0).collect()
        for piece in sequence.pieces
        if piece.doc_id == 5005
    )
    assert training_tokens == [*Tokenizer().encode(pa.array([OWN]))[0], 1]


@pytest.mark.parametrize(
    "rows, kept",
    [([], set()), (edge_case_rows(), {None, 2, 3, 4, 6, 8, 9, 10, 11, 12, 13})],
)
def test_edge_case_rows_and_empty_table(spark, tmp_path, rows, kept):
    packed = corpus_pipeline.run(spark, write_source(spark, tmp_path, rows))
    assert set(values(packed, "doc_id")) == kept
