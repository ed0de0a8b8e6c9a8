"""Materialize intermediate tables in the shared working directory.

A materialized step survives executor loss, and its shuffle files are never read again. They are
released immediately, so an operator only needs disk space for its largest step, not for all steps.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pacehouse.files import TempFolder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. The files last until the application ends."""
    return _written_to(TempFolder(rows.sparkSession), rows)


@contextmanager
def scratch() -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup:

        def materialize(rows: DataFrame) -> DataFrame:
            folder = TempFolder(rows.sparkSession)
            cleanup.callback(folder.remove)
            return _written_to(folder, rows)

        yield materialize


def _written_to(folder: TempFolder, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder.path}/rows"
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only a caller that found it disabled resets it, so concurrent threads never leave it enabled.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
