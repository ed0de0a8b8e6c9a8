"""License detection using a trained paragraph classifier.

A logistic regression on word unigrams and bigrams distinguishes the license families and "unknown".
It learns the families from `license_templates` and the unknown class from the corpus itself, and
its probabilities are calibrated on held-out examples. A family is reported only if the paragraph
also contains most of the bigrams of one of its templates. Each matched family is scored separately
against "unknown", excluding n-grams specific to the other matched families, so a paragraph can have
any number of labels.

Training uses a bounded sample. Scanning uses only SQL functions: n-grams are broadcast-joined to
the vocabulary, so only the feature indices of known n-grams are shuffled, never text.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    exp,
    explode,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from pacehouse.llm import license_templates as templates
from pacehouse.llm.corpus import DOC_KEY, Corpus, document_text
from pacehouse.llm.descent import minimize
from pacehouse.llm.tables import nested_literal, literal_table, sample_by_hash

UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *sorted(templates.NAMES.keys() | templates.NOTICES.keys())]
SAMPLE_DOCUMENTS = 400
SAMPLE_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_COVERAGE = 0.8

# A paragraph ends at a blank line, or with a line that ends a sentence.
PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)\s*|\s*\n)"
# N-grams made up only of stop words carry no signal, and dropping them keeps the features sparse.
STOP_WORDS = (
    "a an and are as at be by dem for from in is it its los of on or that the this to und was with"
).split()


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier whose size is bounded by the templates, regardless of corpus size."""

    # Vocabulary of n-gram hashes; the list position is the feature index.
    grams: list[int]
    # One row per feature plus a final bias row, with one column per family.
    weights: list[list[float]]
    # Templates per family, each with its ``text`` and the feature indices of all its n-grams
    # (``wording``) and of its bigrams (``pairs``).
    templates: list[list[dict]]


def train_license_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
) -> LicenseModel:
    """Train the classifier, learning the unknown class from a sample of at most the given size.

    Paragraphs that match a template are excluded from the sample. ``docs`` may be empty.
    """
    examples = _synthetic_examples()
    template_texts = _template_texts()
    texts = [text for _, text in examples + template_texts]
    texts_df = literal_table(
        docs.sparkSession, enumerate(texts), "number int, paragraph string"
    )
    is_informative = ~(col("word").isin(STOP_WORDS) & col("last").isin(STOP_WORDS))
    ngram_rows = (
        _extract_ngrams(texts_df)
        .filter(is_informative)
        .select("number", "gram", "is_pair")
        .collect()
    )
    vocab = sorted({row.gram for row in ngram_rows})
    feature_index = {ngram: index for index, ngram in enumerate(vocab)}
    feature_matrix = np.zeros((len(texts), len(vocab)), bool)
    is_bigram = np.zeros(len(vocab), bool)
    for index, ngram, is_pair in ngram_rows:
        feature_matrix[index, feature_index[ngram]], is_bigram[feature_index[ngram]] = (
            True,
            is_pair,
        )
    template_bigrams = feature_matrix[len(examples) :] & is_bigram

    negatives = _sample_paragraph_features(
        docs, vocab, sample_documents, sample_paragraphs
    )
    coverage = (
        negatives.astype(np.float32) @ template_bigrams.T / template_bigrams.sum(axis=1)
    )
    negatives = negatives[coverage.max(axis=1) < MIN_COVERAGE]
    labels = np.array([FAMILIES.index(family) for family, _ in examples])
    by_family = [[] for _ in FAMILIES]
    for (family, text), feature_mask in zip(
        template_texts, feature_matrix[len(examples) :], strict=True
    ):
        features = np.flatnonzero(feature_mask)
        template = {
            "text": text,
            "pairs": features[is_bigram[features]].tolist(),
            "wording": features.tolist(),
        }
        by_family[FAMILIES.index(family)].append(template)
    return LicenseModel(
        vocab,
        _fit(feature_matrix[: len(examples)], labels, negatives).tolist(),
        by_family,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add the license ``notices`` found in each row's text and their sorted, distinct ``licenses``.

    Each notice has a zero-based ``paragraph`` index, a ``family``, a ``probability``, the matched
    ``template`` and the ``coverage`` of that template's bigrams. A paragraph gets one notice per
    family it names. A name contained in a more specific one is ignored, as is a bare "All rights
    reserved" alongside a license. Both arrays are empty if nothing is found, including for null and
    empty texts. See `corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    paragraphs = corpus.texts.select(
        *DOC_KEY, _explode_paragraphs().alias("number", "paragraph")
    )
    featurized = _extract_features(paragraphs, [*DOC_KEY, "number"], model.grams)
    if min_coverage > 0:
        bigrams = sorted(
            {
                bigram
                for group in model.templates
                for template in group
                for bigram in template["pairs"]
            }
        )
        featurized = featurized.filter(
            exists("features", lambda feature: feature.isin(bigrams))
        )
    # Wrap these expressions in explode(array(...)) so downstream steps do not re-evaluate them.
    matched = featurized.select(
        "*", explode(array(_matched_templates(model, min_coverage))).alias("named")
    )
    likely = F.filter(
        _scored(model), lambda match: match.probability >= min_probability
    )
    scored = matched.select(*DOC_KEY, "number", explode(array(likely)).alias("likely"))
    is_only_match = size("likely") == 1
    accepted = F.filter("likely", lambda match: match.is_binding | is_only_match)
    detections = scored.select(*DOC_KEY, "number", inline(accepted))
    family = nested_literal(FAMILIES, "array<string>")[col("label")].alias("family")
    notice = struct(
        col("number").alias("paragraph"), family, "probability", "template", "coverage"
    )
    doc_notices = detections.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(notice)).alias("notices")
    )
    notices = coalesce("notices", array().cast(doc_notices.schema["notices"].dataType))
    scanned = (
        corpus.with_results(doc_notices).drop("licenses").withColumn("notices", notices)
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("notices.family")))


def _explode_paragraphs() -> Column:
    return posexplode(split("text", PARAGRAPH_END_PATTERN))


def _extract_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Return a row per unigram and bigram: its hash (``gram``), first ``word`` and ``last`` word."""
    normalized = replace(lower("paragraph"), lit("licenc"), lit("licens"))
    tokenized = paragraphs.withColumn(
        "words", split(normalized, r"[^\p{L}\p{N}]+")
    ).drop("paragraph")
    return (
        tokenized.selectExpr("*", "posexplode(words) AS (place, word)")
        .selectExpr("*", "explode(array(false, true)) AS is_pair")
        .selectExpr("*", "if(is_pair, get(words, place + 1), word) AS last")
        .filter("word != '' AND last != ''")
        .withColumn("gram", xxhash64("word", "last", "is_pair"))
    )


def _extract_features(
    paragraphs: DataFrame, keys: list[str], vocab: list[int]
) -> DataFrame:
    """Return the ``features`` of each paragraph.

    Paragraphs with no features are dropped, since the bias alone classifies them as unknown.
    """
    vocab_df = literal_table(
        paragraphs.sparkSession, enumerate(vocab), "feature int, gram bigint"
    )
    known_ngrams = _extract_ngrams(paragraphs).join(broadcast(vocab_df), "gram")
    return known_ngrams.groupBy(*keys).agg(
        sort_array(collect_set("feature")).alias("features")
    )


def _matched_templates(model: LicenseModel, min_coverage: float) -> Column:
    """Return a paragraph's template matches, excluding those subsumed by another family's match."""

    def match_template(template: Column) -> Column:
        matched_bigrams = array_intersect(template.pairs, "features")
        return struct(
            (~template.text.isin(templates.RIGHTS_RESERVED_PHRASES)).alias(
                "is_binding"
            ),
            (size(matched_bigrams) / size(template.pairs)).alias("coverage"),
            template.text.alias("template"),
            template.label.alias("label"),
            template.wording.alias("wording"),
            matched_bigrams.alias("held"),
        )

    def is_subsumed_by(match: Column, other: Column) -> Column:
        is_shorter = (match.label != other.label) & (
            size(match.held) < size(other.held)
        )
        return is_shorter & (size(array_except(match.held, other.held)) == 0)

    def keep_most_specific(matches: Column) -> Column:
        return F.filter(
            matches, lambda match: ~exists(matches, partial(is_subsumed_by, match))
        )

    all_templates = nested_literal(
        [
            {**template, "label": label}
            for label, group in enumerate(model.templates)
            for template in group
        ],
        "array<struct<text: string, pairs: array<int>, wording: array<int>, label: int>>",
    )
    matches = F.filter(
        transform(all_templates, match_template),
        lambda match: match.coverage >= min_coverage,
    )
    return transform(array(matches), keep_most_specific)[0]


def _scored(model: LicenseModel) -> Column:
    """Return each family's best template match in ``named``, with the family's ``probability``."""
    relative_weights = [[weight - row[0] for weight in row] for row in model.weights]
    weights = nested_literal(relative_weights, "array<array<double>>")

    def is_best(match: Column) -> Column:
        return match == array_max(
            F.filter("named", lambda other: other.label == match.label)
        )

    def add_probability(match: Column) -> Column:
        family_features = flatten(
            F.filter("named", lambda other: other.label == match.label).wording
        )
        features = array_except(
            "features", array_except(flatten("named.wording"), family_features)
        )
        logit = aggregate(
            features,
            weights[len(model.grams)][match.label],
            lambda acc, feature: acc + weights[feature][match.label],
        )
        return match.withField("probability", 1 / (1 + exp(-logit)))

    return transform(F.filter("named", is_best), add_probability)


def _template_texts() -> list[tuple[str, str]]:
    sources = (templates.NAMES, templates.NOTICES)
    return [
        (family, text)
        for source in sources
        for family in source
        for text in source[family]
    ]


def _synthetic_examples() -> list[tuple[str, str]]:
    sources = (templates.NAMES, templates.NAME_TEMPLATES), (
        templates.NOTICES,
        templates.NOTICE_TEMPLATES,
    )
    positives = [
        (family, pattern.format(text))
        for source, patterns in sources
        for family in source
        for text, pattern in product(source[family], patterns)
    ]
    return positives + [(UNKNOWN, text) for text in templates.HARD_NEGATIVES]


def _sample_paragraph_features(
    docs: DataFrame, vocab: list[int], max_docs: int, max_paragraphs: int
) -> np.ndarray:
    """Return a boolean feature matrix for a sample of paragraphs.

    The last row represents paragraphs with no features.
    """
    texts = sample_by_hash(
        docs.select("doc_id", document_text()), max_docs, "doc_id", "text"
    )
    paragraphs = (
        texts.select(_explode_paragraphs().alias("number", "paragraph"))
        .drop("number")
        .distinct()
    )
    sampled = (
        paragraphs.withColumn("lot", xxhash64("paragraph"))
        .orderBy("lot")
        .limit(max_paragraphs)
    )
    feature_rows = sorted(_extract_features(sampled, ["lot"], vocab).collect())
    feature_matrix = np.zeros((len(feature_rows) + 1, len(vocab)), bool)
    for row, (_, features) in enumerate(feature_rows):
        feature_matrix[row, features] = True
    return feature_matrix


def _fit(
    synthetic: np.ndarray, labels: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit calibrated weights on clean and noisy synthetic examples, with negatives as unknown."""
    rng = np.random.default_rng(0)

    def build_dataset(
        negatives: np.ndarray, *clean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build inputs and one-hot labels, augmenting with n-gram dropout and background text."""
        noisy = synthetic & (rng.random(synthetic.shape) > 0.1) | rng.choice(
            negatives, len(synthetic)
        )
        inputs = np.vstack([*clean, noisy, rng.choice(negatives, len(synthetic))])
        classes = np.concatenate([np.tile(labels, len(clean) + 1), 0 * labels])
        with_bias = np.column_stack([inputs, np.ones(len(inputs), bool)])
        return (
            with_bias.astype(np.float32),
            np.eye(len(FAMILIES), dtype=np.float32)[classes],
        )

    held_out = np.arange(len(negatives)) % 5 == 0
    inputs, y_true = build_dataset(
        np.vstack([negatives[~held_out], negatives[-1]]), synthetic
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = np.exp(_log_softmax(inputs @ weights)) - y_true
        return inputs.T @ errors / len(inputs) + 1e-4 * weights

    initial_weights = np.zeros((inputs.shape[1], len(FAMILIES)), np.float32)
    weights = minimize(gradient, initial_weights, steps=120, rate=0.3)
    return _calibrate_weights(weights, *build_dataset(negatives[held_out]))


def _calibrate_weights(
    weights: np.ndarray, inputs: np.ndarray, y_true: np.ndarray
) -> np.ndarray:
    """Scale the weights and shift the unknown class bias to minimize loss on held-out examples."""
    logits = inputs @ weights
    unknown_one_hot = np.eye(len(FAMILIES))[0]
    # Smooth the targets as in Platt scaling, since so few examples cannot justify full confidence.
    counts = y_true @ y_true.sum(axis=0)[:, None]
    targets = (y_true * counts + 1 / len(FAMILIES)) / (counts + 1)

    def loss(params: tuple[float, float]) -> float:
        return -(
            targets * _log_softmax(params[0] * logits + params[1] * unknown_one_hot)
        ).sum()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 9)), key=loss
    )
    weights = scale * weights
    weights[-1] += shift * unknown_one_hot
    return weights.round(4)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
