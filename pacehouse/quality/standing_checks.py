"""The three standard pre-load checks: duplicate ids, batch size and mean kudos."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, count_if, lit, when

from pacehouse.functions.measures import mean_kudos_from_partials
from pacehouse.functions.stats import (
    Z_SCORE_THRESHOLD,
    snap_to_zero,
    within_limit,
    z_score,
)
from pacehouse.operators.joins import with_totals
from pacehouse.operators.reuse import materialized
from pacehouse.quality.duplicates import find_duplicate_ids
from pacehouse.quality.history import (
    get_production_weekly_rollup,
    weekly_baseline,
    weekly_rollup,
)
from pacehouse.quality.verdicts import HALT, WARN, record_checks
from pacehouse.sources.records import is_valid_record, parse_records
from pacehouse.warehouse import Warehouse

STANDARD_CHECKS = ("duplicate_ids", "weekly_count", "weekly_kudos")

_WITHIN_LIMIT = f"'less_equals', {Z_SCORE_THRESHOLD}D"
_UNPIVOT_CHECKS_SQL = f"""
    stack(3,
        'duplicate_ids', NULL, NULL, NULL, double(duplicate_ids), 'equals', 0D,
        'weekly_count', double(batch_rows), count_mean, count_std, count_z, {_WITHIN_LIMIT},
        'weekly_kudos', batch_kudos, kudos_mean, kudos_std, kudos_z, {_WITHIN_LIMIT}
    ) AS (check_name, batch_value, history_mean, history_std, result, comp_operator, threshold)"""


def build_standard_checks(
    production: DataFrame,
    staged: DataFrame,
    subject: str,
    halt_on: Collection[str] = (),
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Build the three standard checks for a staged batch, as input to `record_checks`.

    Duplicates are counted in production. Checks named in ``halt_on`` halt on failure; the others
    warn. ``weeks`` is an optional precomputed weekly rollup of production.
    """
    if unknown := set(halt_on) - set(STANDARD_CHECKS):
        raise ValueError(
            f"there is no standing check named {', '.join(sorted(unknown))}"
        )
    batch_metrics = staged.agg(
        count("*").alias("batch_rows"), avg("kudos_count").alias("batch_kudos")
    )
    duplicates = find_duplicate_ids(production).agg(count("*").alias("duplicate_ids"))
    weeks = weekly_rollup(production) if weeks is None else weeks
    metrics = _with_drift_scores(with_totals(batch_metrics, duplicates), weeks)
    return _as_checks(metrics, lit(subject), halt_on)


def compute_export_metrics(lines: DataFrame, weeks: DataFrame) -> DataFrame:
    """Compute quality metrics per export date in a single pass over the raw lines."""
    is_valid = col("good")
    per_id = (
        parse_records(lines)
        .groupBy("export_date", is_valid_record().alias("good"), "id")
        .agg(
            count("*").alias("records"),
            count("kudos_count").alias("kudos_values"),
            F.sum("kudos_count").alias("kudos_sum"),
        )
    )
    batch_metrics = per_id.groupBy("export_date").agg(
        F.sum(when(is_valid, col("records")).otherwise(0)).alias("batch_rows"),
        F.sum(when(is_valid, 0).otherwise(col("records"))).alias("bad_records"),
        count_if(is_valid & (col("records") > 1)).alias("duplicate_ids"),
        *(
            F.sum(when(is_valid, col(name))).alias(name)
            for name in ("kudos_values", "kudos_sum")
        ),
    )
    return _with_drift_scores(
        batch_metrics.withColumn("batch_kudos", mean_kudos_from_partials()), weeks
    )


def _with_drift_scores(batch_metrics: DataFrame, weeks: DataFrame) -> DataFrame:
    return with_totals(batch_metrics, weekly_baseline(weeks)).withColumns(
        {
            "count_std": snap_to_zero(col("count_std")),
            "kudos_std": snap_to_zero(col("kudos_std")),
            "count_z": z_score("batch_rows", "count_mean", "count_std"),
            "kudos_z": z_score("batch_kudos", "kudos_mean", "kudos_std"),
        }
    )


def _as_checks(
    metrics: DataFrame, subject: Column, halt_on: Collection[str] = ()
) -> DataFrame:
    severity = when(col("check_name").isin(*halt_on), HALT).otherwise(WARN)
    checks = metrics.withColumn("subject", subject).selectExpr(
        "subject", _UNPIVOT_CHECKS_SQL
    )
    return checks.withColumn("severity", severity)


def validate_staged_batch(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record the three standard checks for the staged batch. Failures only warn.

    Production ids must be unique, and the batch's row count and mean kudos must each be within
    1.645 standard deviations of the historical weekly mean.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    subject = warehouse.staged_batch().name
    weeks = get_production_weekly_rollup(warehouse)
    checks = build_standard_checks(
        warehouse.activities(), warehouse.staged(), subject, weeks=weeks
    )
    return record_checks(warehouse, checks).select(
        "check_name",
        "batch_value",
        "history_mean",
        "history_std",
        "result",
        "threshold",
        "passed",
    )


def validate_each_export(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run and record the standard checks for every pending export, before any is loaded.

    Duplicates are counted within each export. Returns one row per export date.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    lines = warehouse.input("export_lines")
    metrics = materialized(
        compute_export_metrics(lines, get_production_weekly_rollup(warehouse))
    )
    subject = concat(lit("the export of "), col("export_date").cast("string"))
    record_checks(warehouse, _as_checks(metrics, subject))
    failure_flags = (
        col("duplicate_ids") > 0,
        ~within_limit("count_z"),
        ~within_limit("kudos_z"),
    )
    return metrics.select(
        "export_date",
        col("batch_rows").alias("good_records"),
        "bad_records",
        "duplicate_ids",
        "count_z",
        "kudos_z",
        sum(failed.cast("int") for failed in failure_flags).alias("failed_checks"),
    )
