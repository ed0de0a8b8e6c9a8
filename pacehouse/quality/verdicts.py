"""Evaluate, record and report data quality checks, and decide whether the pipeline continues."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import BooleanType, TimestampType

from pacehouse.schema import DOUBLE, TEXT, make_schema
from pacehouse.warehouse import Batch, Warehouse

logger = logging.getLogger(__name__)

CONTINUE, WARN, HALT = "continue", "warn", "halt"

# Supported operator names and their SQL equivalents.
COMPARISONS = {
    "equals": "=",
    "greater_equals": ">=",
    "greater": ">",
    "less_equals": "<=",
    "less": "<",
    "not_equal": "!=",
    "not_equals": "!=",
}

CHECK_RESULTS_SCHEMA = make_schema(
    check_name=TEXT,
    subject=TEXT,
    batch_value=DOUBLE,
    history_mean=DOUBLE,
    history_std=DOUBLE,
    result=DOUBLE,
    comp_operator=TEXT,
    threshold=DOUBLE,
    severity=TEXT,
    passed=BooleanType(),
    outcome=TEXT,
    message=TEXT,
    error=TEXT,
    checked_at=TimestampType(),
)


class CheckHalted(RuntimeError):
    """Raised when a check with severity ``halt`` fails, so downstream steps must not run."""


def with_check_outcomes(checks: DataFrame) -> DataFrame:
    """Compare ``result`` with ``threshold`` and add ``passed``, ``outcome`` and ``message``.

    Also requires ``check_name``, ``subject``, ``comp_operator`` and ``severity``. A null operand or
    an unknown operator fails the check, since an unevaluated check has not validated the data.
    """
    branches = (
        f"WHEN '{name}' THEN result {op} threshold" for name, op in COMPARISONS.items()
    )
    return checks.selectExpr(
        "*", f"coalesce(CASE comp_operator {' '.join(branches)} END, false) AS passed"
    ).selectExpr(
        "*",
        f"if(passed, '{CONTINUE}', if(severity = '{HALT}', '{HALT}', '{WARN}')) AS outcome",
        """format_string('%s %s for %s: %s %s %s', check_name, if(passed, 'passed', 'FAILED'),
                         subject, result, comp_operator, threshold) AS message""",
    )


def record_checks(
    warehouse: Warehouse, checks: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Evaluate the checks, append them to the results table and return the written rows."""
    results = with_check_outcomes(checks).withColumn("checked_at", current_timestamp())
    return warehouse.check_results.append(results.to(CHECK_RESULTS_SCHEMA), batch)


def report_check_results(results: DataFrame) -> bool:
    """Collect and log a small set of check results, and return whether all passed.

    Raises `CheckHalted` if a check with severity ``halt`` failed. To send the messages to a chat or
    paging service, add a handler to this module's logger.
    """
    rows = results.select("passed", "outcome", "message").collect()
    for row in rows:
        logger.log(logging.INFO if row.passed else logging.WARNING, "%s", row.message)
    if halt_messages := [row.message for row in rows if row.outcome == HALT]:
        raise CheckHalted("; ".join(halt_messages))
    return all(row.passed for row in rows)
