"""Spark session setup and shared working directory helpers."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings do not affect results. Joins on hot keys rely on AQE to split skewed partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets loads use a shuffled hash join on staged IDs instead of sorting wide production rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. The deployment sets master and resources."""
    builder = SparkSession.builder.appName("pacehouse")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path in storage shared by all executors."""
    return f"{_shared_folder(spark).rstrip('/')}/pacehouse/{prefix}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return _local_temp_folder()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="pacehouse-")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
