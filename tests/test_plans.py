"""Test that physical query plans scale to large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, count_if, month, when

from pacehouse.catalog import discover_jobs
from pacehouse.operators.joins import lookup
from pacehouse.operators.upsert import upsert
from pacehouse.reports.dashboard import country_months
from pacehouse.warehouse.production import ProductionTable
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.rows import activity, make_dataframe, land
from tests.support.settings import settings
from tests.support.skewed import skewed_tables

# Disable broadcast joins and lower the AQE thresholds so small tables are planned like large ones.
NO_BROADCAST_CONF = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def final_plan(capsys):
    def explain(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), col("id").alias("value")
    )


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("skewed"), **skewed_tables())


def operators_after_scan(plan: str, scan_detail: str) -> list[str]:
    """Return the operators downstream of the single scan whose description has `scan_detail`."""
    nodes = re.findall(r"^(\W*)(\w+)(.*)", plan, re.MULTILINE)
    (scan_index,) = (
        index for index, node in enumerate(nodes) if scan_detail in node[2]
    )
    depth, operators = len(nodes[scan_index][0]), []
    for indent, operator, _ in reversed(nodes[:scan_index]):
        if len(indent) < depth:
            depth = len(indent)
            operators = [*operators, operator]
    return operators


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, hot_rows, final_plan
):
    means_df = hot_rows.groupBy("key").agg(avg("value").alias("mean"))
    with settings(spark, NO_BROADCAST_CONF):
        above_mean_count = count_if(col("value") > col("mean"))
        assert "skew=true" in final_plan(
            lookup(hot_rows, means_df, ["key"]).groupBy("key").agg(above_mean_count)
        )


def test_upsert_uses_skew_join_for_hot_key(spark, hot_rows, final_plan):
    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in final_plan(
            upsert(hot_rows, hot_rows.filter("value < 900"), "key")
        )


@pytest.mark.parametrize("name", ["upsert_latest_version", "catch_up_missed_weeks"])
def test_load_scans_bucketed_production_once_without_shuffle(
    spark, data_dir, root, monkeypatch, capsys, name
):
    original_write = ProductionTable.write

    def explain_and_write(table, df, *args, **kwargs):
        df.explain()
        return original_write(table, df, *args, **kwargs)

    discover_jobs()["gated_load_with_halt"](spark, data_dir / "sf0.001", root)
    monkeypatch.setattr(ProductionTable, "write", explain_and_write)
    with settings(spark, NO_BROADCAST_CONF):
        discover_jobs()[name](spark, data_dir / "sf0.001", root)

    operators = operators_after_scan(capsys.readouterr().out, "SelectedBucketsCount")
    assert "ShuffledHashJoin" in operators and not {"Exchange", "Sort"} & set(operators)


@pytest.mark.parametrize(
    "partitions",
    [
        {"spark.sql.shuffle.partitions": 1},
        {"spark.sql.shuffle.partitions": 7},
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 11},
    ],
    ids=["fewer than buckets", "no multiple of them", "adaptive"],
)
def test_initial_load_shuffles_production_once(
    spark, warehouse, monkeypatch, capsys, partitions
):
    original_write = ProductionTable.write

    def explain_and_write(table, df, *args, **kwargs):
        df.explain()
        return original_write(table, df, *args, **kwargs)

    retained_ids = [None, None, "twice", "twice", *map(str, range(100))]
    incoming_ids = [None, "", "edited", "edited", "new"]
    existing_rows = [
        activity(id, kudos_count=0) for id in [*retained_ids, "", *["edited"] * 3]
    ]
    land(warehouse.source, activities=existing_rows)
    monkeypatch.setattr(ProductionTable, "write", explain_and_write)
    with settings(spark, NO_BROADCAST_CONF | partitions):
        warehouse.production.load(
            make_dataframe(spark, [activity(id, kudos_count=1) for id in incoming_ids])
        )

    result_df = warehouse.activities()
    assert Counter(values(result_df.filter("kudos_count = 0"), "id")) == Counter(
        retained_ids
    )
    assert Counter(values(result_df.filter("kudos_count = 1"), "id")) == Counter(
        incoming_ids
    )
    task_ids = [re.search(r"/part-(\d+)", file)[1] for file in result_df.inputFiles()]
    assert len(set(task_ids)) == len(task_ids)
    assert (
        operators_after_scan(capsys.readouterr().out, "Format: Parquet").count(
            "Exchange"
        )
        == 1
    )


def test_country_months_computes_totals_and_shares_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = [
        *[activity("1", location_country=" PERU ", kudos_count=3)] * 2,
        activity(None, location_country="", kudos_count=2),
        activity("2"),
        activity("3", "2022-07-01", location_country="Peru"),
        activity("4", "2022-08-01", location_country="Peru", kudos_count=1),
        activity("5", "2022-08-01", kudos_count=-1),
        activity("6", None, location_country="Peru", kudos_count=9),
    ]
    activities_df = make_dataframe(spark, rows)
    monthly_df = country_months(
        activities_df.mapInArrow(count_rows, activities_df.schema)
    )
    monthly_df = monthly_df.withColumn("month", month("activity_month"))
    assert values(
        monthly_df, "month", "country", "activity_count", "total_kudos", "kudos_share"
    ) == [
        (6, None, 2, 2, 0.25),
        (6, "peru", 2, 6, 0.75),
        (7, "peru", 1, 0, None),
        (8, None, 1, -1, None),
        (8, "peru", 1, 1, None),
    ]
    assert rows_read.value == len(rows)
    assert country_months(make_dataframe(spark, [])).isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, final_plan):
    plan = final_plan(
        discover_jobs()["weekly_kudos_change_by_week_start"](
            spark, data_dir / "sf0.001"
        )
    )
    assert "EqualTo(type,Run)" in plan and "LessThan(start_date,2023-01-01" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["type", "workout_type", "kudos_count", "start_date"]


def test_top_runs_uses_partial_window_group_limit(spark, data_dir, final_plan):
    plan = final_plan(discover_jobs()["top_runs_by_kudos"](spark, data_dir / "sf0.001"))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "activity_version_history",
        "extraction_run_audit",
        "kudos_model_features",
        "overlapping_recordings",
        "running_groups",
        "stream_kudos_gains",
        "stream_request_rate",
        "watermark_log_audit",
    ],
)
def test_results_match_specification_when_hot_keys_are_split(spark, skewed, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            discover_jobs()[name](spark, skewed), run_specification(skewed, name)
        )
