"""Reassemble records from the input splits of export files, avoiding whole-file reads.

A record ends at the first line break outside a well-formed quoted field. Only the rare lines with
an unpaired quote can open or close a multiline field, so finding record boundaries only requires
sorting a few flags for those lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pacehouse.operators.joins import lookup, union_by_name
from pacehouse.operators.reuse import materialized

# Files are hashed into _SERIES independently numbered buckets of _SERIES_LINES line IDs each.
_SERIES = 256
_SERIES_LINES = 1 << 38

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?=\||\r?\z)'
_UNCLOSED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_START_PATTERN = rf'(?:(?>"{_CLOSING_QUOTE_PATTERN}|(?!{_UNCLOSED_FIELD_PATTERN})[^|]*+)\|)*+{_UNCLOSED_FIELD_PATTERN}'


def number_lines(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file`` and a ``line_id`` sequential per file."""
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    with_metadata_df = text_df.selectExpr(*metadata_exprs, "value")
    lines_df = materialized(
        with_metadata_df.withColumn("serial", monotonically_increasing_id())
    )
    bucket = pmod(xxhash64("file"), lit(_SERIES))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(bucket).orderBy("file", "split")
    )
    offset = bucket * _SERIES_LINES + cumulative_lines - col("last_serial")
    split_offsets_df = (
        lines_df.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select("file", "split", offset.alias("shift"))
    )
    with_offsets_df = lookup(lines_df, split_offsets_df, ["file", "split"])
    return with_offsets_df.selectExpr(
        "file", "serial + shift AS line_id", "value AS line"
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge `number_lines` output into one row per record, keeping the first line's ID."""
    record_ids_df = materialized(_assign_multiline_record_ids(lines_df))
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))
    multiline_df = (
        lines_df.join(record_ids_df, "line_id")
        .groupBy("file", "record_id")
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
        .withColumnRenamed("record_id", "line_id")
    )
    records_df = union_by_name(
        lines_df.join(record_ids_df, "line_id", "left_anti"), multiline_df
    )
    return records_df.withColumn("line", regexp_replace("line", r"\r\z", ""))


def _assign_multiline_record_ids(lines_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``record_id`` of every line in a multiline record.

    Most lines reset the quote state: whether they end inside a quoted field does not depend on
    earlier lines. The rest preserve or toggle it, so the state is a parity since the last reset.
    """
    line = col("line")
    opens_field = line.rlike(rf"\A{_MULTILINE_START_PATTERN}")
    closes_field = line.rlike(rf"\A{_CLOSING_QUOTE_PATTERN}")
    resets_state = ~closes_field | (
        opens_field
        == line.rlike(rf"\A{_CLOSING_QUOTE_PATTERN}\|{_MULTILINE_START_PATTERN}")
    )
    flags = (
        opens_field.alias("opens"),
        closes_field.alias("closes"),
        resets_state.alias("settles"),
    )
    file_window = Window.partitionBy("file").orderBy("line_id")
    since_reset_window = Window.partitionBy("file", "stretch").orderBy("line_id")
    return (
        lines_df.filter(~line.rlike(rf"\A{_QUOTED_CONTENT_PATTERN}\z"))
        .select("file", "line_id", *flags)
        .withColumn("stretch", count_if("settles").over(file_window))
        .withColumn("ends_open", count_if("opens").over(since_reset_window) % 2 == 1)
        .withColumn(
            "continues", col("closes") & lag("ends_open", 1, False).over(file_window)
        )
        .withColumn("opened_at", lag("line_id").over(file_window))
        .withColumn(
            "record_id", F.max(expr("if(continues, NULL, line_id)")).over(file_window)
        )
        .filter("continues")
        .select("record_id", explode(sequence("opened_at", "line_id")).alias("line_id"))
        .distinct()
    )
