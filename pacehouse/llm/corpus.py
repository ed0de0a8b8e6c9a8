"""The document model shared by the operators.

These rules apply to every document operator unless its docstring says otherwise:

- Null text is treated as an empty string. Text is never truncated.
- A null ``doc_id`` is a valid id and sorts first.
- Rows with the same id and text are one document and get the same result.
- Rows with the same id but different text are distinct documents, ordered deterministically.
- Other columns are ignored. Where they are passed through, output columns win on name conflicts.
- An empty input yields an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from pacehouse.operators.joins import lookup

# Unique key and sort order for documents. The variant distinguishes texts that share an id.
DOC_KEY = ["doc_id", "variant"]
DOC_KEY_SCHEMA = "doc_id bigint, variant bigint"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column cast to string, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def unicode_text() -> Column:
    """Return `document_text` with invalid UTF-8 replaced by U+FFFD, for character operations."""
    return make_valid_utf8(document_text()).alias("text")


class Corpus:
    """Assigns unique keys to documents and joins per-document results back to the source rows."""

    def __init__(self, docs: DataFrame):
        self._docs = docs
        # Unique ids avoid shuffling text here, and a constant variant compresses to almost nothing.
        self._unique_ids = docs.groupBy(doc_id()).count().filter("count > 1").isEmpty()
        variant = (
            lit(0).cast("bigint") if self._unique_ids else xxhash64(document_text())
        )
        self._key = [doc_id(), variant.alias("variant")]

    @property
    def counted_texts(self) -> DataFrame:
        """One row per document: its key, its ``text`` and its source row count (``rows``)."""
        texts = self._docs.select(*self._key, document_text())
        if self._unique_ids:
            return texts.withColumn("rows", lit(1).cast("bigint"))
        return texts.groupBy(*DOC_KEY, "text").agg(count("*").alias("rows"))

    @property
    def texts(self) -> DataFrame:
        """One row per document: its key and its ``text``."""
        return self.counted_texts.drop("rows")

    def with_results(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` onto the source rows by document key."""
        result_columns = [name for name in results.columns if name not in DOC_KEY]
        keyed = self._docs.drop(*result_columns).select(
            *self._key, struct("*").alias("row")
        )
        return lookup(keyed, results.hint("shuffle_hash"), DOC_KEY).select(
            "row.*", *result_columns
        )

    def without(self, keys: DataFrame) -> DataFrame:
        """Return one source row per document, excluding documents with the given keys."""
        keyed = self._docs.select(*self._key, struct("*").alias("row"))
        if not self._unique_ids:
            keyed = keyed.groupBy(*DOC_KEY).agg(
                min_by("row", to_json("row")).alias("row")
            )
        return exclude_documents(keyed, keys).select("row.*")


def exclude_documents(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the document key. A hash join built on the narrow keys avoids sorting text."""
    return lookup(df, keys.select(*DOC_KEY).hint("shuffle_hash"), DOC_KEY, "left_anti")


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return rows with a duplicate value in ``column``, adding its count as ``occurrences``.

    Tolerates skewed values: the count is pre-aggregated and skewed join partitions can be split.
    """
    counts = df.groupBy(column).agg(count("*").alias("occurrences"))
    return lookup(df, counts.filter("occurrences > 1"), [column], "inner")
