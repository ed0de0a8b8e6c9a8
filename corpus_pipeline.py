"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Edge-case rows are handled as described in `pacehouse.llm.corpus`. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, size, struct, when

from pacehouse.llm.exact_dedup import drop_exact_duplicates
from pacehouse.llm.jaccard_join import drop_near_duplicates
from pacehouse.llm.packing import pack_pieces
from pacehouse.llm.queries import token_pieces, fit_toxicity_with_holdout
from pacehouse.llm.scratch import scratch, stored
from pacehouse.llm.substring_dedup import remove_repeated_passages
from pacehouse.llm.tables import read_table
from pacehouse.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the documents and source labels, then drop flagged documents."""
    return drop_toxic(docs, fit_toxicity_with_holdout(spark, docs, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest id."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents left blank.

    ``n_chars`` is recomputed for modified documents. All others pass through unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_row = when(size("removed_spans") == 0, col("row"))
    output_row = output_row.when(col("kept_text").rlike(r"\S"), updated_row)
    # Filtering on kept_text would make Spark evaluate the passage removal twice per document.
    return deduped_df.select(inline(array_compact(array(output_row))))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2048-token sequence.

    Each piece keeps its ``tokens``, which `pacehouse.llm.packing.build_sequences` concatenates
    and pads.
    """
    return pack_pieces(token_pieces(docs))


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the source documents, materializing each stage's output to storage."""
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch() as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
