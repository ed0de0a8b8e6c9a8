"""Toxicity scoring by non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation confirms some texts as toxic (the positives) and leaves the rest unlabelled. Unlabelled
text is a mixture with a known toxic fraction, the class *prior*, so the loss on clean text can be
estimated without negative examples: it is the loss on unlabelled text minus the prior times the
same loss on toxic text. Overfitting the positives drives that estimate below zero, in which case
training takes a gradient ascent step on it.

The model is linear in the frequencies of selected words and word prefixes. It is trained on bounded
samples, and then scores the full text of every document in one pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from pacehouse.llm import arrays
from pacehouse.llm.arrays import Batches
from pacehouse.llm.corpus import doc_id, unicode_text
from pacehouse.llm.descent import minimize
from pacehouse.llm.scratch import scratch
from pacehouse.llm.tables import sample_by_hash
from pacehouse.llm.words import ALPHANUMERIC, Words
from pacehouse.operators.joins import lookup

TOXICITY_THRESHOLD = 0.5
MAX_POSITIVES = 5_000
MAX_UNLABELLED = 20_000
SKETCH_HASHES = 3

# Prefix lengths used as stems, so that inflected forms of a word share features.
STEM_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: number of positive texts with the feature, standard deviations above
# the count expected by chance, and estimated toxic fraction of the texts that contain it.
MIN_SUPPORT = 3
MIN_EVIDENCE = 3
MIN_PRECISION = 0.35
WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier defined by feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability that each text is toxic."""
        logits = np.full(len(texts), self.bias)
        for batch_slice in arrays.slice_by_size(
            arrays.byte_lengths(texts), arrays.CHUNK_BYTES
        ):
            rows, columns, values = _sparse_feature_matrix(
                texts[batch_slice], self.features
            )
            np.add.at(logits[batch_slice], rows, values * self.weights[columns])
        return pa.array(_sigmoid(logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Train a model on the positives in ``labels``, using all documents as the unlabelled set.

    A ``doc_id`` is positive if any of its labels has ``toxic`` = 1. Labels of 0 are not used as
    negative examples, only to estimate the prior if none is given. Labels with a null or no
    matching document are ignored. Each set is deduplicated (exact and most near duplicates) and
    sampled by content hash, up to the given size. With no positives, the model predicts nothing as
    toxic.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts = docs.select(doc_id(), unicode_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    valid_labels = labels.select(doc_id(), col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") == 1).alias("toxic")
    )
    with scratch() as store:
        sketches = texts.mapInArrow(
            _minhash_sketch, "doc_id long, text_hash long, sketch array<long>"
        )
        sketches = store(lookup(sketches, doc_labels, ["doc_id"]).drop("doc_id"))
        prior = prior or _estimate_toxic_prior(sketches)
        sample_keys = _sample_deduplicated(
            sketches.filter("toxic"), max_confirmed
        ).withColumn("confirmed", lit(True))
        sample_keys = sample_keys.union(
            _sample_deduplicated(sketches, max_unlabelled).withColumn(
                "confirmed", lit(False)
            )
        )
        sample = texts.join(broadcast(sample_keys), "text_hash").drop("doc_id")
        sample = store(sample.dropDuplicates(["text_hash", "confirmed"]))
        features = _select_features(sample, prior)
        examples = _build_training_examples(sample, features)
    return _fit(examples, features, prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 at or above the threshold, otherwise 0.

    The score depends only on the text, which is never truncated. A null or empty text scores the
    same as one with no matching features. Every row is scored, regardless of its id or duplicates.
    Existing ``score`` and ``predicted`` columns are replaced, and all others are preserved.
    """
    scored = docs.drop("score", "predicted").withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return model.score(texts)

    return arrow_udf(score, DoubleType())(unicode_text())


def _minhash_sketch(batches: Batches) -> Batches:
    """Replace each text with a MinHash ``sketch``: its minimum shingle hash per hash function."""
    for chunk in arrays.chunk_by_text_size(batches):
        shingles, offsets = Words(chunk["text"]).shingles()
        min_hashes = np.zeros((len(chunk), SKETCH_HASHES), np.uint64)
        has_words = np.diff(offsets) > 0
        for column in min_hashes.T:
            shingles = arrays.mix64(shingles)
            column[has_words] = np.minimum.reduceat(shingles, offsets[:-1][has_words])
        offsets = np.arange(len(chunk) + 1) * SKETCH_HASHES
        sketches = arrays.to_list_array(min_hashes.view(np.int64).ravel(), offsets)
        yield chunk.drop_columns("text").append_column("sketch", sketches)


def _deduplicate_by_sketch(sketches: DataFrame) -> DataFrame:
    """Drop exact and near duplicates by keeping one text per value of each sketch component."""
    first = F.min(struct("text_hash", "toxic", "sketch")).alias("first")
    for i in range(SKETCH_HASHES):
        sketches = sketches.groupBy(col("sketch")[i]).agg(first).select("first.*")
    return sketches


def _estimate_toxic_prior(sketches: DataFrame) -> float:
    labelled = _deduplicate_by_sketch(sketches.dropna(subset="toxic"))
    num_toxic, total = labelled.agg(count_if("toxic"), count("*")).first()
    if num_toxic and num_toxic == total:
        # Positive-only labels cannot give the prior, but their corpus fraction is a lower bound.
        total = _deduplicate_by_sketch(sketches).count()
    return (num_toxic + 0.1) / (max(total, num_toxic) + 1)


def _sample_deduplicated(sketches: DataFrame, size: int) -> DataFrame:
    return sample_by_hash(
        _deduplicate_by_sketch(sketches).select("text_hash"), size, "text_hash"
    )


def _select_features(sample: DataFrame, prior: float) -> np.ndarray:
    """Select all features that are significantly more frequent in positive than unlabelled texts.

    Every selected feature occurs in the positive sample, which bounds the number of features.
    """

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in arrays.chunk_by_text_size(batches, 4 * arrays.CHUNK_BYTES):
            is_positive = chunk["confirmed"].to_numpy(zero_copy_only=False)
            for rows, hashes in _extract_features(_tokenize(chunk["text"])):
                encoded = pa.array(hashes).dictionary_encode()
                num_features = len(encoded.dictionary)
                flat_indices = np.sort(rows * num_features + encoded.indices.to_numpy())
                rows, feature_ids = np.divmod(
                    flat_indices[arrays.run_start_mask(flat_indices)],
                    max(num_features, 1),
                )
                ids_by_label = (
                    feature_ids[is_positive[rows] == label] for label in (True, False)
                )
                counts = [
                    np.bincount(ids, minlength=num_features) for ids in ids_by_label
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["feature", "toxic", "any"]
                )

    sample_sizes = dict(sample.groupBy("confirmed").count().collect())
    num_positive = sample_sizes.get(True, 1)
    num_unlabelled = sample_sizes.get(False, 1)
    counts = sample.mapInArrow(
        count_doc_frequencies, "feature bigint, toxic bigint, any bigint"
    )
    positive_freq = F.sum("toxic")
    unlabelled_freq = F.sum("any")
    expected = (unlabelled_freq + 1) * num_positive / num_unlabelled
    feature_stats = counts.groupBy("feature").agg(
        positive_freq.alias("support"),
        (prior * positive_freq / expected).alias("precision"),
        ((positive_freq - expected) / sqrt(expected + 1)).alias("evidence"),
    )
    selected = feature_stats.filter(
        f"support >= {MIN_SUPPORT} AND evidence >= {MIN_EVIDENCE} AND precision >= {MIN_PRECISION}"
    )
    feature_table = selected.select("evidence", "feature").toArrow()
    ranked = feature_table.sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    return ranked["feature"].to_numpy()


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the sample in a deterministic order as sparse vectors (``columns``, ``rates``)."""

    def vectorize(batches: Batches) -> Batches:
        for chunk in arrays.chunk_by_text_size(batches):
            rows, columns, values = _sparse_feature_matrix(chunk["text"], features)
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "text_hash": chunk["text_hash"],
                    "confirmed": chunk["confirmed"],
                    "columns": arrays.to_list_array(columns.astype(np.int32), offsets),
                    "rates": arrays.to_list_array(values.astype(np.float32), offsets),
                }
            )

    schema = (
        "text_hash bigint, confirmed boolean, columns array<int>, rates array<float>"
    )
    examples = sample.mapInArrow(vectorize, schema).toArrow()
    return examples.sort_by([("confirmed", "ascending"), ("text_hash", "ascending")])


def _fit(examples: pa.Table, features: np.ndarray, prior: float) -> ToxicityModel:
    """Minimize the non-negative risk under the sigmoid loss, with weights constrained to >= 0."""
    is_positive = examples["confirmed"].to_numpy()
    if not is_positive.any():
        return ToxicityModel(features, np.zeros(len(features)), -np.inf)
    rows = arrays.parent_indices(arrays.list_lengths(examples["columns"]))
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "rates")
    )
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights

    def gradient(parameters: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(rows, values * parameters[columns], len(is_positive))
            + parameters[-1]
        )
        scores = _sigmoid(logits)
        # Risk = pos_weights @ (1 - scores) + neg_weights @ scores; the second term must stay >= 0.
        score_grad = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_grad = score_grad * scores * (1 - scores)
        weight_grad = np.bincount(columns, values * logit_grad[rows], len(features))
        return np.append(weight_grad + WEIGHT_DECAY * parameters[:-1], logit_grad.sum())

    lower_bounds = np.append(np.zeros(len(features)), -np.inf)
    initial_parameters = np.append(np.zeros(len(features)), np.log(prior / (1 - prior)))
    parameters = minimize(
        gradient, initial_parameters, steps=400, rate=0.1, floor=lower_bounds
    )
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def _tokenize(texts: pa.Array) -> Words:
    separator_pattern = r"[^\x00-\x7f\pL\pM\pN]"
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " "),
        ALPHANUMERIC,
    )


def _extract_features(words: Words):
    """Yield the row indices and hashes of all occurrences: whole words, then each prefix length."""
    rows = arrays.parent_indices(words.counts)
    lengths = words.ends - words.starts
    yield rows, words.hashes.view(np.int64)
    prefixes = arrays.sliding_uint64(words.data)[words.starts]
    for size in STEM_BYTES:
        long_enough = lengths >= size
        rows = rows[long_enough]
        lengths = lengths[long_enough]
        prefixes = prefixes[long_enough]
        yield rows, arrays.mix64(arrays.leading_bytes(prefixes, size)).view(np.int64)


def _sparse_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse text-by-feature matrix in COO format: rows, columns and values.

    Term counts are normalized by the square root of the text length, so that in a long text an
    isolated word is not overweighted and a toxic paragraph is not diluted away.
    """
    words = _tokenize(texts)
    width = max(len(features), 1)
    flat_indices = []
    for rows, hashes in _extract_features(words):
        columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        flat_indices.append(rows[columns >= 0] * width + columns[columns >= 0])
    flat_indices, term_counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, width)
    return rows, columns, np.log1p(term_counts / np.sqrt(1 + words.counts[rows] / 100))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
