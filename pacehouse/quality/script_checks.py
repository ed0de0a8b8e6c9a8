"""User-configured checks, each defined by two SQL scripts, a comparison operator and a severity."""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from pacehouse.parallel import run_concurrently
from pacehouse.quality.verdicts import WARN, report_check_results, record_checks
from pacehouse.schema import DOUBLE, TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.sources.scripts import SCRIPT_ERRORS, error_summary, run_sql_script
from pacehouse.warehouse import Warehouse

_MEASUREMENT_SCHEMA = make_schema(
    check_name=TEXT,
    subject=TEXT,
    result=DOUBLE,
    comp_operator=TEXT,
    threshold=DOUBLE,
    severity=TEXT,
    error=TEXT,
)


class ScriptCheck(NamedTuple):
    """A check comparing the results of ``script_1`` and ``script_2`` using ``comp_operator``."""

    check_name: str
    script_1: str
    script_2: str
    comp_operator: str
    severity: str | None = WARN


class _ScalarResult(NamedTuple):
    number: float | None = None
    error: str | None = None


def load_configured_checks(warehouse: Warehouse) -> list[ScriptCheck]:
    """Load check definitions from the source folder. The table is small enough to collect."""
    return [ScriptCheck(*row) for row in warehouse.input("validation_checks").collect()]


def run_checks(warehouse: Warehouse, checks: Sequence[ScriptCheck]) -> DataFrame:
    """Run and record all checks, even if some fail.

    Pass the results to `report_check_results` to act on them. Scripts can query ``activities`` and
    ``staged_activities``. Scripts are deduplicated across checks and run concurrently.
    """
    spark = warehouse.spark
    tables = warehouse.activity_tables() | {"activities": warehouse.production.read()}
    scripts = sorted(
        {script for check in checks for script in (check.script_1, check.script_2)}
    )
    results = run_concurrently(
        spark, *(partial(_evaluate_scalar, spark, script, tables) for script in scripts)
    )
    results_by_script = dict(zip(scripts, results, strict=True))
    measurements = []
    for name, script_1, script_2, operator, severity in checks:
        left = results_by_script[script_1]
        right = results_by_script[script_2]
        subject = f"[{script_1}] and [{script_2}]"
        error = left.error or right.error
        measurements.append(
            (name, subject, left.number, operator, right.number, severity, error)
        )
    return record_checks(
        warehouse,
        create_small_dataframe(spark, measurements, _MEASUREMENT_SCHEMA).coalesce(1),
    )


def run_check(
    warehouse: Warehouse,
    script_1: str,
    script_2: str,
    comp_operator: str,
    severity: str = WARN,
) -> bool:
    """Run, record and log one check. Returns whether it passed, or raises `CheckHalted`."""
    check = ScriptCheck("single_check", script_1, script_2, comp_operator, severity)
    return report_check_results(run_checks(warehouse, [check]))


def _evaluate_scalar(
    spark: SparkSession, script: str, tables: Mapping[str, DataFrame]
) -> _ScalarResult:
    """Run a script and return the number in its first row and column, or an error message."""
    try:
        result = run_sql_script(spark, script, tables)
        if not isinstance(result.schema[0].dataType, NumericType):
            return _ScalarResult(error="the script's first column is not a number")
        row = result.first()
    except SCRIPT_ERRORS as error:
        return _ScalarResult(error=error_summary(error))
    if row is None or row[0] is None or math.isnan(row[0]):
        return _ScalarResult(error="the script gave no value")
    return _ScalarResult(float(row[0]))


def run_configured_checks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record every configured check, returning both script results and the outcome.

    The outcome is continue, warn or halt, and only halt tells the caller to stop. A script that
    errors or returns no numeric value fails only the checks that use it.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return run_checks(warehouse, load_configured_checks(warehouse)).selectExpr(
        "check_name", "result AS result_1", "threshold AS result_2", "passed", "outcome"
    )
