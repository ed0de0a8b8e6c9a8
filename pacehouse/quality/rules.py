"""Row-level data quality rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from pacehouse.operators.joins import union_by_name, with_totals
from pacehouse.schema import TEXT, make_schema
from pacehouse.session import create_small_dataframe
from pacehouse.warehouse import Warehouse

# Rule name -> SQL predicate matching invalid rows. A null result is not a violation.
VALUE_RULES = {
    "missing_key": "id IS NULL OR start_date IS NULL",
    "negative_measure": "distance < 0 OR moving_time < 0 OR total_elevation_gain < 0",
    "moving_over_elapsed": "moving_time > elapsed_time",
    "pulse_order": "average_heartrate > max_heartrate",
    "speed_order": "max_speed > 0 AND average_speed > max_speed",
    "bad_position": (
        "(lat IS NULL) != (lng IS NULL) OR abs(lat) > 90 OR abs(lng) > 180 OR (lat = 0 AND lng = 0)"
    ),
}


def find_rule_violations(
    activities: DataFrame, rules: Mapping[str, str] = VALUE_RULES
) -> DataFrame:
    """Return each invalid row once, with the rules it violates listed in ``broken_rules``."""
    predicates = {name: expr(condition) for name, condition in rules.items()}
    rule_names = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    )
    any_violation = " OR ".join(f"({condition})" for condition in rules.values())
    return activities.filter(any_violation).withColumn(
        "broken_rules", array_compact(rule_names)
    )


def check_rules(
    warehouse: Warehouse, activities: DataFrame, rules: Mapping[str, str] = VALUE_RULES
) -> DataFrame:
    """Quarantine invalid rows and build a summary of every rule from the quarantine table."""
    quarantine = warehouse.quarantine("rule_offenders").replace(
        find_rule_violations(activities, rules)
    )
    violations = quarantine.read().select(
        explode("broken_rules").alias("rule_name"),
        "athlete_id",
        lit(True).alias("offends"),
    )
    all_rules = create_small_dataframe(
        warehouse.spark, zip(rules), make_schema(rule_name=TEXT)
    )
    counts = (
        union_by_name(violations, all_rules)
        .groupBy("rule_name")
        .agg(
            count("offends").alias("failed_rows"),
            count_distinct("athlete_id").alias("failed_athletes"),
        )
    )
    return with_totals(counts, activities.groupBy().count()).select(
        *counts.columns,
        try_divide("failed_rows", "count").alias("failed_share"),
        (col("failed_rows") == 0).alias("passed"),
    )


def value_rule_checks(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every production row against the value rules and quarantine invalid rows.

    Returns the failed row and athlete counts per rule. The production table is not modified.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    return check_rules(warehouse, warehouse.activities())
