"""Column profiles: nulls, distinct values, ranges and text lengths."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, isnull, length, lit, when
from pyspark.sql.types import IntegralType

from pacehouse.functions.dates import epoch_seconds
from pacehouse.functions.measures import sum_or_zero
from pacehouse.operators.joins import union_by_name, union_with_source
from pacehouse.schema import BIGINT, DOUBLE, TEXT, UTC_TIMESTAMP, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse import Warehouse

_COLUMN_ID_SCHEMA = make_schema(table_name=TEXT, column_name=TEXT)


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of tables that share the same string, numeric and timestamp columns.

    Value counts are computed first. This distributes each column across all tasks, and the
    remaining statistics are derived from the distinct values alone.
    """
    unioned = union_with_source("table", dict(enumerate(tables.values())))
    col_names = unioned.columns[1:]
    value, count = col("value"), col("count")
    measures_by_type = {
        TEXT: length(value).alias("length"),
        BIGINT: value.cast("double").alias("number"),
        DOUBLE: value.alias("number"),
        UTC_TIMESTAMP: epoch_seconds(value).cast("double").alias("number"),
    }
    value_stats = (
        value_counts.select(
            get(lit(list(tables)), col("table")).alias("table_name"),
            get(lit(col_names), col("position")).alias("column_name"),
            count,
            isnull(value).alias("is_null"),
            measures_by_type[value_counts.schema["value"].dataType],
        )
        for value_counts in _value_counts(unioned)
    )
    all_columns = create_small_dataframe(
        unioned.sparkSession, product(tables, col_names), _COLUMN_ID_SCHEMA
    )
    placeholder_rows = all_columns.selectExpr(
        "*", "int(NULL) AS length", "double(NULL) AS number"
    )
    return (
        union_by_name(placeholder_rows, *value_stats)
        .groupBy(*_COLUMN_ID_SCHEMA.names)
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(when(col("is_null"), count)).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max("length").alias("max_length"),
        )
    )


def _value_counts(df: DataFrame) -> list[DataFrame]:
    """Return per-column value counts, with one DataFrame for each losslessly widened data type.

    Each DataFrame reads only its own columns, so together they scan the data once.
    """
    exprs_by_type = {}
    for position, field in enumerate(df.schema[1:]):
        data_type = (
            BIGINT if isinstance(field.dataType, IntegralType) else field.dataType
        )
        data_type = data_type if data_type in (TEXT, BIGINT, UTC_TIMESTAMP) else DOUBLE
        expr = f"{position}, cast(`{field.name}` AS {data_type.simpleString()})"
        exprs_by_type.setdefault(data_type, []).append(expr)
    return [
        df.selectExpr(
            "table", f"stack({len(exprs)}, {', '.join(exprs)}) AS (position, value)"
        )
        .groupBy("table", "position", "value")
        .count()
        for exprs in exprs_by_type.values()
    ]


def column_profile(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Profile every column of production and staging side by side.

    Distinct counts are exact, and timestamp ranges are reported in Unix epoch seconds.
    """
    return profile(Warehouse(spark, sf_dir, root).activity_tables())
