"""Run user-supplied SQL scripts and return the results as DataFrames."""

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Exceptions raised when a script is invalid or fails at runtime.
SCRIPT_ERRORS = (PySparkException, Py4JJavaError)

_TRAILING_SEMICOLON_PATTERN = re.compile(r";(?:\s|;|--[^\n']*+)*+\Z")


def run_sql_script(
    spark: SparkSession, script: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query against the named tables.

    Table names are bound as CTEs around the script rather than as views. Scripts can therefore run
    concurrently without modifying the session catalog, and a script that is a command rather than
    a query fails to parse.
    """
    ctes = ", ".join(
        f"`{_escape_braces(name).replace('`', '``')}` AS (SELECT * FROM {{table_{index}}})"
        for index, name in enumerate(tables)
    )
    table_args = {f"table_{index}": df for index, df in enumerate(tables.values())}
    query = _escape_braces(_TRAILING_SEMICOLON_PATTERN.sub("", script))
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **table_args)


def error_summary(error: Exception) -> str:
    """Return the first line of a failed script's error message."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0]


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
