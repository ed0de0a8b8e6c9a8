"""Tests that the toxicity model needs only positive labels and predicts held-out labels correctly."""

import random
import string
import zlib

import pyarrow.parquet as pq
import pytest

from pacehouse.llm.queries import toxicity_scores
from pacehouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    edited,
    edge_case_rows,
    table,
    words,
)
from tests.support.compare import values

# Made-up insults.
INSULTS = ["grubwit", "snarfle", "dunderpate", "blort", "Wëaselface"]


def make_text(doc_id: int) -> str:
    """Generate a text that contains insults when doc_id is a multiple of 8."""
    rng = random.Random(doc_id)
    tokens = words(rng.randint(20, 300), doc_id)
    if doc_id % 8 == 0:
        tokens += [
            f"“{insult}!”" for insult in rng.choices(INSULTS, k=2 + len(tokens) // 60)
        ]
    rng.shuffle(tokens)
    return " ".join(tokens)


ROWS = [(doc_id, make_text(doc_id)) for doc_id in range(1600)]
POSITIVE_LABELS = [(doc_id, 1) for doc_id in range(0, 800, 8)]


def train_model(spark, rows=ROWS, labels=POSITIVE_LABELS, **options):
    labels = table(spark, labels, "doc_id bigint, toxic int")
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, rows)), labels, **options
    )


def count_misclassified(spark, model) -> int:
    scored = score_toxicity(documents(spark, ROWS[800:]), model)
    return scored.filter("predicted != int(doc_id % 8 = 0)").count()


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, prior=1 / 8)


def test_learns_without_negative_labels(spark, model):
    assert count_misclassified(spark, model) <= 2


def test_small_samples_with_many_toxic_near_duplicates(spark):
    near_duplicates = [
        (doc_id, edited(make_text(8), 1, doc_id)) for doc_id in range(2000, 2800)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(800)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    model = train_model(
        spark, ROWS + near_duplicates, labels, max_confirmed=80, max_unlabelled=1000
    )
    assert count_misclassified(spark, model) <= 8


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic insults made of random letters, each appearing in six positive examples.
    insults = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=10))
        for n in range(300)
    ]

    def make_example(seed: int) -> str:
        return " ".join(
            words(10, seed) + [insults[seed // 8 % 300]] * 3 * (seed % 8 == 0)
        )

    rows = [(n, make_example(n)) for n in range(14_400)]
    model = train_model(spark, rows, [(n, 1) for n, _ in rows[::8]], prior=1 / 8)
    held_out_docs = documents(
        spark, [(n, make_example(n)) for n in range(14_400, 16_800)]
    )
    assert (
        score_toxicity(held_out_docs, model)
        .filter("predicted != int(doc_id % 8 = 0)")
        .count()
        == 0
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained = train_model(spark, ROWS[::-1], prior=1 / 8)
    assert (retrained.weights.tolist(), retrained.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = " ".join(words(200_000, 1))
    docs = documents(
        spark, [(1, clean_text), (2, clean_text + " ".join(["", *INSULTS] * 1500))]
    )
    assert values(drop_toxic(docs, model), "doc_id") == [1]


def test_edge_case_rows_and_labels(spark):
    labels = [*POSITIVE_LABELS, (None, 1), (1, None), (8, 0), (8, 1), (-5, 1)]
    model = train_model(spark, ROWS + edge_case_rows(), labels, prior=1 / 8)
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in scored if row.doc_id != 8
    )
    assert drop_toxic(docs, model).columns == docs.columns


@pytest.mark.parametrize(
    "rows, labels", [([], POSITIVE_LABELS), (ROWS[:9], []), ([(0, None)], [(0, 0)])]
)
def test_scores_are_zero_without_positive_examples(spark, rows, labels):
    scored = score_toxicity(documents(spark, rows), train_model(spark, rows, labels))
    assert values(scored, "score", "predicted") == [(0.0, 0)] * len(rows)


def test_query_on_held_out_labels(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    labels = pq.read_table(sample_dir / "labels.parquet").to_pydict()
    label_by_doc_id = dict(zip(labels["doc_id"], labels["toxic"], strict=True))
    scored = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    outcomes = [
        (label_by_doc_id.get(row.doc_id), row.predicted)
        for row in scored
        if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))
    # Allow for label noise: about 5% of texts labelled toxic contain no toxic words.
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
