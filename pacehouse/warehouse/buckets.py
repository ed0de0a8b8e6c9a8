"""Read and write folders bucketed by a join key, so that joins do not shuffle their rows.

Spark reads bucketing metadata only from its catalog, so a folder is registered as an external table
just long enough to write it or plan a read. Dropping an external table keeps its files. The bucket
count is encoded in the folder's path.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pacehouse.warehouse.versions import parse_partition_value

_LABEL = "id_buckets"


def bucket_label(buckets: int) -> str:
    """Return the path segment that marks the folders below it as bucketed."""
    return f"{_LABEL}={buckets}"


def buckets_of(folder: str) -> int:
    """Parse the bucket count from a folder's path, or return 0 if it is not bucketed."""
    return int(parse_partition_value(folder, _LABEL) or 0)


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, folder: str, key: str
) -> None:
    """Write Parquet bucketed by ``key`` to a new folder whose path contains a `bucket_label`."""
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(buckets_of(folder), key).saveAsTable(
            table_name, "parquet", path=folder
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str
) -> DataFrame:
    """Read a bucketed folder, preserving its hash partitioning by ``key``."""
    bucket_spec = f"CLUSTERED BY ({key}) INTO {buckets_of(folder)} BUCKETS"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        schema_ddl = schema.toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"pacehouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
