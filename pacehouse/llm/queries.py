"""Queries that run each operator on a full table in a source directory with production settings.

The results are used for audits and run comparisons, so most large outputs are reduced to digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
)

from pacehouse.llm import bpe
from pacehouse.llm.corpus import document_text
from pacehouse.llm.exact_dedup import group_exact_duplicates
from pacehouse.llm.jaccard_join import group_near_duplicates
from pacehouse.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from pacehouse.llm.packing import split_into_pieces, pack_pieces
from pacehouse.llm.substring_dedup import remove_repeated_passages
from pacehouse.llm.suffix_dedup import remove_repeated_bytes
from pacehouse.llm.tables import literal_table, read_table
from pacehouse.llm.top_k import quantize_embeddings, top_inner_products
from pacehouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from pacehouse.llm.url_filter import apply_url_rules
from pacehouse.operators.reuse import spread

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
END_OF_DOCUMENT_ID = 1
LABEL_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _read_documents(spark, sf_dir)
    scored = score_toxicity(docs, fit_toxicity_with_holdout(spark, docs, sf_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_toxicity_with_holdout(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the documents, holding out one fold of the source labels."""
    return train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(_read_documents(spark, sf_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece with its token checksum and position in a training sequence."""
    return pack_pieces(token_pieces(docs).drop("tokens"))


def token_pieces(docs: DataFrame) -> DataFrame:
    """Run `split_into_pieces` with the production vocabulary and add a token checksum per piece."""
    pieces = split_into_pieces(docs, bpe.Tokenizer(), END_OF_DOCUMENT_ID)
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "tokens")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer()
    return bpe.decode(
        bpe.encode(_read_documents(spark, sf_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the size and canonical document of its exact-duplicate group."""
    return group_exact_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return metrics, source ids and remaining text."""
    source_ids = sort_array(array_distinct("removed_spans.source_id")).alias(
        "source_ids"
    )
    deduplicated = remove_repeated_passages(_read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id", *_removal_metrics(), source_ids, col("kept_text").alias("text")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return metrics and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(_read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id", *_removal_metrics(), sha2("kept_bytes", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license families, notice count and highest notice probability."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    families = nullif(array_join("licenses", ","), lit(""))
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        coalesce(families, lit(UNKNOWN)).alias("licenses"),
        size("notices").cast("bigint").alias("n_notices"),
        array_max("notices.probability").alias("probability"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the top five other embeddings by inner product."""
    vectors = quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), vectors, NUM_NEIGHBOURS
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, sf_dir))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def _removal_metrics() -> list[Column]:
    removed_bytes = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return [
        octet_length(document_text()).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
    ]
