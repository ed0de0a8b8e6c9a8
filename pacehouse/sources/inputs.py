"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacehouse.schema import INPUT_SCHEMAS

# Backlogs are processed in micro-batches of this size, which also bounds the data per key.
MICRO_BATCH_BYTES = 32 << 30


def input_path(sf_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(sf_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(sf_dir, table))


def stream_input(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The streaming file source rejects a single file path but accepts a glob that matches one.
    return stream_files(
        spark, input_path(sf_dir, "{" + table + "}"), INPUT_SCHEMAS[table]
    )


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files, raising the one-week ``maxFileAge`` default so none are skipped."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, maxFileAge="36500d"
    ).parquet(path)
