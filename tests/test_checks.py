"""Tests for data quality check results and user-defined SQL checks and models."""

import operator

import duckdb
import pyarrow.parquet as pq
import pytest

from pacehouse.plans.model_scripts import (
    SqlModel,
    build_model,
    build_models,
    run_model_scripts,
)
from pacehouse.quality.rules import value_rule_checks
from pacehouse.quality.script_checks import (
    ScriptCheck,
    run_check,
    run_checks,
    run_configured_checks,
)
from pacehouse.quality.standing_checks import (
    validate_each_export,
    validate_staged_batch,
)
from pacehouse.quality.verdicts import CheckHalted
from tests.support.compare import query, values
from tests.support.rows import activity, land, line, record

OPERATORS = {
    "equals": operator.eq,
    "greater_equals": operator.ge,
    "greater": operator.gt,
    "less_equals": operator.le,
    "less": operator.lt,
    "not_equal": operator.ne,
    "not_equals": operator.ne,
}


def passes(op_name: str, left: float | None, right: float | None) -> bool:
    return (
        op_name in OPERATORS
        and None not in (left, right)
        and OPERATORS[op_name](left, right)
    )


def test_comparison_operators_handle_less_equal_greater_and_null_operands(
    warehouse, source
):
    land(source)
    op_names = [*OPERATORS, "EQUALS", "equals ", ""]
    cases = {
        f"{name}/{left}": (name, left) for name in op_names for left in (1, 2, 3, None)
    }
    checks = [
        ScriptCheck(case, f"SELECT int({left or 'NULL'})", "SELECT 2.0", name)
        for case, (name, left) in cases.items()
    ]
    results = dict(values(run_checks(warehouse, checks), "check_name", "passed"))
    assert results == {
        case: passes(name, left, 2) for case, (name, left) in cases.items()
    }


def test_script_without_numeric_result_fails_only_its_own_check(
    spark, warehouse, source
):
    land(source, activities=[activity("1"), activity("2")])
    expected_by_script = {
        "SELECT count(*), 'more' FROM activities; -- done": 2.0,
        "WITH t AS (SELECT int(id) AS n FROM activities) SELECT n FROM t ORDER BY n DESC": 2.0,
        "SELECT length('{}')": 2.0,
        "SELECT 1 / (count(*) - 2) FROM activities": None,
        "SELECT distance FROM staged_activities": None,
        "SELECT 'two'": None,
        "SELEC 2": None,
        "CREATE TABLE made_by_script (id int) USING parquet": None,
    }
    checks = [
        ScriptCheck(script, script, "SELECT 2", "equals")
        for script in expected_by_script
    ]
    results = run_checks(warehouse, checks).collect()
    assert {row.check_name: row.result for row in results} == expected_by_script
    assert all(row.passed == (row.error is None) for row in results)
    assert spark.catalog.listTables() == []


def test_scripts_support_common_warehouse_sql_syntax(warehouse, source):
    starts = ("2022-06-06", "2022-06-13", "2022-06-14", "2022-06-19 23:00")
    land(source, activities=[activity("1", start) for start in starts])
    script = """
        WITH weeks AS (
            SELECT DATE_TRUNC('week', start_date::date) AS monday, COUNT(*) AS n
            FROM activities WHERE DATE_PART('year', start_date) = '2022'
            GROUP BY monday ORDER BY monday
        )
        SELECT excess FROM (
            SELECT busiest - staged AS gap, ABS(gap) * 10 AS excess
            FROM (SELECT MAX(n) AS busiest FROM weeks),
                (SELECT COUNT(*) AS staged FROM staged_activities)
        );"""
    assert run_check(warehouse, script, "SELECT 30;", "equals")


def test_only_failed_check_with_halt_severity_raises(warehouse, source):
    land(source)
    assert run_check(warehouse, "SELECT 1", "SELECT 1", "equals", "halt")
    assert not run_check(warehouse, "SELECT 1", "SELECT 1", "less", "warn")
    with pytest.raises(
        CheckHalted, match=r"\[SELECT 1\] and \[SELECT 2\]: 1.0 greater 2.0"
    ):
        run_check(warehouse, "SELECT 1", "SELECT 2", "greater", "halt")
    assert values(warehouse.check_results.read(), "outcome") == [
        "continue",
        "halt",
        "warn",
    ]


def test_configured_checks_match_duckdb(spark, data_dir):
    source = data_dir / "sf0.001"

    def query_scalar(script: str) -> float | None:
        try:
            return float(query(source, script)[0][0].as_py())
        except (duckdb.Error, IndexError, TypeError):
            return None

    report = {
        row.check_name: row
        for row in run_configured_checks(spark, str(source)).collect()
    }
    for check in pq.read_table(source / "validation_checks.parquet").to_pylist():
        expected = (query_scalar(check["script_1"]), query_scalar(check["script_2"]))
        row = report.pop(check["check_name"])
        assert (row.result_1, row.result_2) == pytest.approx(expected)
        assert row.passed == passes(check["comp_operator"], *expected)
        assert (row.outcome == "halt") == (
            not row.passed and check["severity"] == "halt"
        )
    assert not report


def test_zero_variance_history_fails_drift_checks_without_raising(
    spark, warehouse, source
):
    weeks = [f"2022-06-{day:02d}" for day in (1, 8, 15, 22, 29)]
    history = [
        activity(f"{day}/{n}", day, kudos_count=n // 9)
        for day in weeks
        for n in range(10)
    ]
    land(
        source,
        activities=history,
        staged_activities=history[:1],
        export_lines=[line(record())],
    )
    results_df = validate_staged_batch(spark, source, warehouse.root)
    assert values(results_df, "check_name", "history_std", "result", "passed") == [
        ("duplicate_ids", None, 0.0, True),
        ("weekly_count", 0.0, None, False),
        ("weekly_kudos", 0.0, None, False),
    ]
    assert values(
        validate_each_export(spark, source, warehouse.root), "failed_checks"
    ) == [2]
    assert warehouse.check_results.read().count() == 6


def test_invalid_row_is_quarantined_once_with_all_violated_rules(
    spark, warehouse, source
):
    land(source, activities=[activity(None, distance=-1.0), activity("1")])
    value_rule_checks(spark, source, warehouse.root)
    quarantined_df = warehouse.quarantine("rule_offenders").read()
    assert values(quarantined_df, "broken_rules") == [
        ["missing_key", "negative_measure"]
    ]


def test_failed_model_keeps_existing_rows_and_fails_downstream_models(
    warehouse, source
):
    land(source, activities=[activity("1"), activity("x")])
    tables = {"activities": warehouse.activities()}
    build_model(warehouse, "numbers", "SELECT 7 AS n", tables)
    models = [
        SqlModel("on_numbers", 2, "SELECT * FROM numbers"),
        SqlModel("on_ids", 2, "SELECT count(*), max(id) AS last FROM `all ids`"),
        SqlModel("numbers", 1, "SELECT int(id) AS n FROM activities"),
        SqlModel("all ids", 1, "SELECT id FROM activities;"),
        SqlModel("too_early", 1, "SELECT * FROM `all ids`"),
        SqlModel("nothing", 1, "SELECT id, NULL AS note FROM activities WHERE false"),
    ]
    report = build_models(warehouse, models, tables)
    assert values(report, *report.columns) == [
        ("all ids", "built", 2, "id"),
        ("nothing", "built", 0, "id,note"),
        ("numbers", "failed", None, None),
        ("on_ids", "built", 1, "count(1),last"),
        ("on_numbers", "failed", None, None),
        ("too_early", "failed", None, None),
    ]
    assert values(warehouse.model("numbers").read(), "n") == [7]


def test_configured_models_match_duckdb(spark, data_dir):
    source = data_dir / "sf0.001"
    ctes = ["start AS (SELECT 1)"]
    expected = []
    for model in (
        pq.read_table(source / "model_scripts.parquet").sort_by("stage").to_pylist()
    ):
        name = model["model_name"]
        script = model["script"]
        try:
            table = query(source, f"WITH {', '.join(ctes)} FROM ({script})")
        except duckdb.Error:
            expected.append((name, "failed", None, None))
        else:
            ctes.append(f"{name} AS ({script})")
            expected.append(
                (name, "built", table.num_rows, ",".join(table.column_names))
            )
    report = run_model_scripts(spark, str(source))
    assert values(report, *report.columns) == sorted(expected)
