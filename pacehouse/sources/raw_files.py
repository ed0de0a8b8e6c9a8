"""Read raw API responses and legacy export files into the input table schemas.

Both are stored under ``athlete_id=<id>`` directories. Pages are small and are read as whole files.
An export holds all of an athlete's records for one date and is split across tasks like any text
file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    to_date,
    to_timestamp_ntz,
    xxhash64,
)

from pacehouse.functions.dates import timestamp_ntz_literal
from pacehouse.sources.lines import merge_multiline_records, number_lines


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Responses named ``athlete_id=7/run_at=20230305T000005/page=12.json``, as ``api_pages``.

    A retry adds any suffix to the page number. A file's modification time is when it was fetched.
    """
    run_at = to_timestamp_ntz(
        _extract_from_path(r"run_at=(\w+)/"), lit("yyyyMMdd'T'HHmmss")
    )
    mtime_seconds = col("_metadata.file_modification_time").cast("decimal(20,6)")
    return _read_text_files(spark, folder, "page=*.json", wholetext=True).select(
        xxhash64("_metadata.file_path").alias("request_id"),
        _extract_from_path(r"athlete_id=(\d+)/").cast("bigint").alias("athlete_id"),
        run_at.alias("run_at"),
        _extract_from_path(r"page=(\d+)[^/]*$").cast("int").alias("page"),
        (
            timestamp_ntz_literal("1970-01-01") + mtime_seconds.cast("interval second")
        ).alias("fetched_at"),
        col("value").alias("body"),
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Exports named ``athlete_id=7/2023_01_22_export_file.csv``, as ``export_lines``.

    Records may end in LF or CRLF. ``line_id`` rises through each file and is unique within one
    call; whoever appends the rows to a table shifts it past the ids that are there.
    """
    text_df = _read_text_files(
        spark, folder, "????_??_??_export_file*.csv", lineSep="\n"
    )
    export_date = to_date(
        _extract_from_path(r"(\d{4}_\d\d_\d\d)[^/]*$", "file"), "yyyy_MM_dd"
    )
    return merge_multiline_records(number_lines(text_df)).select(
        "line_id",
        export_date.alias("export_date"),
        _extract_from_path(r"athlete_id=(\d+)/", "file")
        .cast("bigint")
        .alias("athlete_id"),
        "line",
    )


def _read_text_files(
    spark: SparkSession, folder: str, glob_pattern: str, **options: object
) -> DataFrame:
    return spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=glob_pattern, **options
    )


def _extract_from_path(pattern: str, path_col: str = "_metadata.file_path") -> Column:
    return regexp_extract(path_col, f"/{pattern}", 1)
