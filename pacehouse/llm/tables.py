"""Helpers for reading corpus tables, taking bounded samples and building small literal tables."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, xxhash64
from pyspark.sql.types import StructType

from pacehouse.sources.inputs import input_path


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(input_path(sf_dir, table))


def sample_by_hash(df: DataFrame, size: int, *by: str) -> DataFrame:
    """Sample up to ``size`` rows, taking those with the smallest hash of the ``by`` columns.

    Hashes too large to make the sample are filtered out during the scan. Otherwise every task would
    send its local top rows to a single final task, whose input would grow with the table.
    """
    row_hash = xxhash64(*by)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dicts as one literal, which plans faster than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame inlined in the query plan, so reading it needs only the JVM."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        inline(nested_literal(records, f"array<{schema.simpleString()}>"))
    )
