"""Helpers that avoid recomputation and improve parallelism. All of them tolerate executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pacehouse.files import TempFolder


def materialized(rows: DataFrame) -> DataFrame:
    """Write the rows to shared temporary storage, kept until the application ends, and reload them.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts the
    result only if it is actually small.
    """
    return _written_to(TempFolder(rows.sparkSession), rows)


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialized`, but delete the files on exit so that streaming jobs do not leak them."""
    folder = TempFolder(rows.sparkSession)
    try:
        yield _written_to(folder, rows)
    finally:
        folder.remove()


def iterate_until(
    rows: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``steps`` until a condition holds, materializing each result and keeping the last."""
    folder = TempFolder(rows.sparkSession)
    rows = _written_to(folder, rows)
    while not until(rows):
        for step in steps:
            previous_folder = folder
            folder = TempFolder(rows.sparkSession)
            rows = _written_to(folder, step(rows))
            previous_folder.remove()
    return rows


def _written_to(folder: TempFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows on the executors and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_derived_columns(
    rows: DataFrame, expensive_expr: Column, /, **columns: str
) -> DataFrame:
    """Add columns defined as SQL over ``it``, which is ``expensive_expr`` evaluated once per row.

    With a plain ``withColumn``, predicate pushdown would inline the whole expression into every
    downstream filter that references one of the columns. A generator blocks that pushdown.
    """
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    derived_cols = expr(
        f"inline(transform(array(_costly), it -> struct({fields_sql})))"
    )
    return (
        rows.withColumn("_costly", expensive_expr)
        .select("*", derived_cols)
        .drop("_costly")
    )


def spread(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan before parsing if it has too few input splits to use all cores.

    Large tables already have enough splits and are not shuffled. Streaming DataFrames are also
    returned unchanged, because their size is unknown.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism, unique_key)
