"""Merge and remove document spans, which are half-open byte ranges ``[start, end)``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BinaryType

from pacehouse.llm.corpus import DOC_KEY, Corpus, document_text


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``removed_spans`` array per document.

    ``extra_aggs`` are aggregated over the parts of each merged span and added to it as fields.
    """
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = merge_span_islands(
        spans, DOC_KEY, col("start") > prev_max_end, *extra_aggs
    )
    span = struct(*merged.drop(*DOC_KEY).columns)
    return merged.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(span)).alias("removed_spans")
    )


def merge_span_islands(
    spans: DataFrame, keys: Sequence[str], is_gap: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive spans with the same keys, starting a new island where ``is_gap`` is true."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    return (
        spans.withColumn("breaks", is_gap)
        .withColumn("island", count_if("breaks").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
        .drop("island")
    )


def remove_spans(corpus: Corpus, removals: DataFrame, into: str) -> DataFrame:
    """Join `merge_spans` output to the corpus and add the bytes outside the spans as column ``into``."""
    spans = coalesce(
        "removed_spans", array().cast(removals.schema["removed_spans"].dataType)
    )
    docs = corpus.with_results(removals).withColumn("removed_spans", spans)
    edges = flatten(
        transform("removed_spans", lambda span: array(span.start, span.end))
    )
    # Texts with no spans to remove stay in the JVM instead of being sent to the Python UDF.
    has_spans = size("removed_spans") > 0
    text = document_text().cast("binary")
    remaining = arrow_udf(_bytes_outside_spans, BinaryType())(
        when(has_spans, text).otherwise(b""), edges
    )
    return docs.drop(into).withColumn(into, when(has_spans, remaining).otherwise(text))


def _bytes_outside_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, offsets: list[int]) -> bytes:
        retained_ranges = zip(
            [0, *offsets[1::2]], [*offsets[::2], len(text)], strict=True
        )
        return b"".join(text[start:end] for start, end in retained_ranges)

    text_bytes = (text.as_py() for text in texts)
    return pa.array(
        map(strip_spans, text_bytes, edges.to_pylist()), pa.binary(), size=len(texts)
    )
