"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle and nothing downstream relies on the join's partitioning. Aggregating one side by the join
key just before the join breaks the first condition, and grouping by that key afterwards breaks the
second. Null-safe equality shuffles on derived expressions, so both conditions hold wherever these
joins are used. There are no broadcast hints: Spark broadcasts only a side it estimates to be small.

As a result, null keys match each other, as in a GROUP BY. Filter them out of the lookup side when
they must not match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct


def lookup(
    rows: DataFrame, keyed: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``keyed``, which has one row per key, using null-safe equality."""
    key_aliases = {key: f"_keyed_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(keyed.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result compares tables by key in one pre-aggregated shuffle, with no outer join.
    """
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def union_with_source(
    source_col: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Combine tables with `union_by_name`, prepending ``source_col`` with each row's source."""
    return union_by_name(
        *(
            rows.select(lit(name).alias(source_col), "*")
            for name, rows in tables.items()
        )
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    totals_struct = totals.select(struct("*")).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")
