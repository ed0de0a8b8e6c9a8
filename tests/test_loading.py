"""Tests for load jobs: loaded rows, quarantined rows and idempotency."""

from datetime import date

import pytest

from pacehouse.plans import backlog, loading, summaries
from pacehouse.plans.repair import repair_duplicate_ids
from pacehouse.plans.staging import load_export_to_staging
from pacehouse.quality.history import weekly_rollup
from pacehouse.reports.running import athlete_monthly_totals
from pacehouse.warehouse import AlreadyLoaded
from pacehouse.warehouse.buckets import buckets_of
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.failures import crash_on_publish
from tests.support.rows import activity, make_dataframe, land, line, record


def test_restaging_date_overwrites_staged_and_quarantined_rows(
    spark, warehouse, source
):
    lines = [line(record("1")), line("torn|"), line(record("2"), "2023-01-29")]
    land(source, export_lines=lines)
    for _ in range(2):
        load_export_to_staging(
            spark, source, warehouse.root, run_date=date(2023, 1, 22)
        )
    assert values(warehouse.staged(), "id") == ["1"]
    assert values(warehouse.quarantine("records").read(), "line") == ["torn|"]


def test_staging_is_loaded_exactly_once_and_cleared_only_after_load(
    spark, warehouse, source
):
    land(
        source,
        activities=[activity("1")],
        staged_activities=[activity(None), activity("2")],
    )
    with crash_on_publish("production", skip=1):
        loading.upsert_staging_to_production(spark, source, warehouse.root)
    assert values(warehouse.activities(), "id") == ["1"]
    with crash_on_publish("staging"):
        loading.upsert_staging_to_production(spark, source, warehouse.root)
    assert warehouse.staged().count() == 2
    for _ in range(2):
        loaded_df = loading.upsert_staging_to_production(spark, source, warehouse.root)
    assert values(loaded_df, "id") == [None, "1", "2"]
    assert warehouse.staged().isEmpty()


def test_corrected_export_for_loaded_date_is_rejected_and_stays_staged(
    spark, warehouse, source
):
    def stage_and_load():
        load_export_to_staging(
            spark, source, warehouse.root, run_date=date(2023, 1, 22)
        )
        return values(
            loading.upsert_staging_to_production(spark, source, warehouse.root), "id"
        )

    land(source, export_lines=[line(record("1")), line(record(""))])
    assert stage_and_load() == stage_and_load() == [None, "1"]
    land(source, export_lines=[line(record("2"))])
    with pytest.raises(AlreadyLoaded, match="roll back to version 0"):
        stage_and_load()
    assert values(warehouse.staged(), "id") == [None, "1", "2"]
    warehouse.production.roll_back(0)
    assert stage_and_load() == [None, "1", "2"]


def test_load_is_unaffected_by_hot_keys_overlays_and_rebucketing(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("pacehouse.warehouse.production.BUSY_ID_ROWS", 2)
    land(
        warehouse.source,
        activities=[activity(id) for id in ["hot", None] * 3 + list("123")],
    )
    production = warehouse.production
    production.load(make_dataframe(spark, [activity("1", kudos_count=1)]))
    assert sorted(map(buckets_of, production.latest().folders)) == [0, 2]
    production.put(make_dataframe(spark, [activity("2", kudos_count=2)]))
    production.load(make_dataframe(spark, [activity("hot", kudos_count=3)]))
    monkeypatch.setattr("pacehouse.warehouse.production.BUCKET_BYTES", 2000)
    production.load(make_dataframe(spark, [activity("3", kudos_count=4)] * 3))
    assert max(map(buckets_of, production.latest().folders)) >= 8
    expected = [(None, None)] * 3 + [("1", 1), ("2", 2)] + [("3", 4)] * 3 + [("hot", 3)]
    assert values(production.read(), "id", "kudos_count") == expected


def test_upsert_moves_activity_between_partitions_and_keeps_other_files(
    spark, warehouse, source
):
    land(
        source,
        activities=[
            activity("1", "2022-01-31"),
            activity("2", "2022-03-01"),
            activity("3", None),
        ],
        staged_activities=[activity("1", "2022-02-01"), activity("4", "2022-03-02")],
    )
    report_df = loading.upsert_by_month_partition(spark, source, warehouse.root)
    outcomes = [
        outcome for _, outcome in values(report_df, "activity_month", "outcome")
    ]
    assert outcomes == ["untouched", "dropped", "created", "rewritten"]
    before, after = warehouse.production.history()[-2:]
    assert set(before.folders) - set(after.folders) == set(
        before.split({"2022-01-01"})[0]
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 300], ids=["month by month", "a few at a time"]
)
def test_load_is_unaffected_by_broadcast_threshold(
    warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "pacehouse.warehouse.production.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    source = land(warehouse.source, **edge_case_tables())
    warehouse.production.keep_by_month()
    loading.load_staging(warehouse)
    assert_same_rows(
        warehouse.activities(),
        run_specification(source, "upsert_staging_to_production"),
    )


def test_append_only_partition_is_compacted_when_fragmented(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("pacehouse.warehouse.production.MAX_PIECES", 2)
    land(warehouse.source, activities=[activity("1")])
    warehouse.production.keep_by_month()
    for id in "234":
        warehouse.production.load(make_dataframe(spark, [activity(id)]))
    assert values(warehouse.activities(), "id") == list("1234")
    assert len(warehouse.production.latest().folders) == 2


def test_duplicate_id_blocks_entire_batch(spark, warehouse, source):
    invalid_batch = [activity(None), activity(None), activity("1", kudos_count=9)]
    staged = [*invalid_batch, activity("2", athlete_id=2)]
    land(source, activities=[activity("1")], staged_activities=staged)
    for _ in range(2):
        loading.gated_load_with_halt(spark, source, warehouse.root)
    assert values(warehouse.activities(), "id", "kudos_count") == [
        ("1", None),
        ("2", None),
    ]
    assert values(warehouse.table("held_batches").read(), "id") == [None, None, "1"]
    assert values(warehouse.check_results.read(), "outcome") == ["continue", "halt"]


def test_append_is_idempotent_and_preserves_existing_files(spark, warehouse, source):
    staged = [
        activity("1", kudos_count=9),
        activity("2"),
        activity("2"),
        activity(None),
    ]
    land(source, activities=[activity("1")], staged_activities=staged)
    assert values(
        loading.append_new_activities(spark, source, warehouse.root), "id"
    ) == ["2"]
    assert loading.append_new_activities(spark, source, warehouse.root).isEmpty()
    assert set(warehouse.production.read(0).inputFiles()) < set(
        warehouse.activities().inputFiles()
    )
    assert warehouse.quarantine("staged_without_id").read().count() == 1


def test_upsert_latest_version_is_idempotent(spark, warehouse, source):
    lines = [
        line(record("1", kudos_count=2), "2023-01-29"),
        line(record("1")),
        line(record("")),
    ]
    land(source, activities=[activity("1")], export_lines=[*lines, line("")])
    for _ in range(2):
        merged_df = loading.upsert_latest_version(spark, source, warehouse.root)
    assert values(merged_df, "id", "kudos_count") == [("1", 2)]
    assert warehouse.quarantine("records_without_id").read().count() == 1
    assert values(warehouse.quarantine("records").read(), "reason") == ["blank"]


def test_repair_deduplicates_and_quarantines_all_removed_rows(spark, warehouse, source):
    duplicates = [activity("1", kudos_count=kudos) for kudos in (None, 5, 5, 5, 2)]
    land(source, activities=[*duplicates, activity("2"), activity(None)])
    repaired_df = repair_duplicate_ids(spark, source, warehouse.root)
    assert values(repaired_df, "id", "kudos_count", "copies") == [
        ("1", 5, 5),
        ("2", None, 1),
    ]
    quarantined_df = warehouse.quarantine("duplicates").read()
    removed = values(quarantined_df, "id", "kudos_count", "removed_copies")
    assert removed == [(None, None, 1), ("1", None, 1), ("1", 2, 1), ("1", 5, 2)]


@pytest.mark.parametrize("by_month", [False, True])
def test_backfill_resumes_after_partial_failure(
    spark, warehouse, source, monkeypatch, by_month
):
    monkeypatch.setattr(backlog, "DATES_PER_PASS", 2)
    lines = [
        line(
            record(id, f"2022-0{week}-01 08:00:00", kudos_count=week),
            f"2023-02-0{week}",
        )
        for week, ids in enumerate(
            [("1", ""), ("1", "2", "2"), ("", "3"), ("2",)], start=1
        )
        for id in ids
    ]
    land(
        source,
        activities=[activity("1"), activity("3"), activity("9", None)],
        export_lines=lines,
    )
    if by_month:
        warehouse.production.keep_by_month()
    with crash_on_publish("production", skip=1):
        backlog.catch_up_missed_weeks(spark, source, warehouse.root)
    assert values(warehouse.activities(), "kudos_count") == [None, None, 1, 1]

    loaded_df = backlog.catch_up_missed_weeks(spark, source, warehouse.root)
    assert_same_rows(loaded_df, run_specification(source, "catch_up_missed_weeks"))
    assert backlog.load_backlog(warehouse, warehouse.input("export_lines")) == []

    land(source, export_lines=[line(record("1"), "2023-01-01")])
    with pytest.raises(ValueError, match="would overwrite later loads"):
        backlog.catch_up_missed_weeks(spark, source, warehouse.root)


def test_incremental_summary_refresh_matches_full_rebuild(spark, warehouse, source):
    existing = [activity("1", "2021-05-01", distance=5.0), activity("2", kudos_count=3)]
    lines = [
        line(record("1", "2022-06-01 08:00:00", kudos_count=4), "2023-01-22"),
        line(record("2", type="Ride"), "2023-01-29"),
        line(record(""), "2023-01-29"),
    ]
    land(source, activities=existing, export_lines=lines)
    job_args = (spark, source, warehouse.root)
    for run_date, attempts in ((date(2023, 1, 22), 1), (date(2023, 1, 29), 2)):
        load_export_to_staging(*job_args, run_date=run_date)
        for _ in range(attempts):
            summaries.refresh_monthly_summary(*job_args)
            rollup_df = summaries.refresh_weekly_rollup(*job_args)
        production_df = loading.upsert_staging_to_production(*job_args)
        monthly_summary = warehouse.table("athlete_monthly_summary")
        assert_same_rows(monthly_summary.read(), athlete_monthly_totals(production_df))
        assert_same_rows(rollup_df.drop("count_change"), weekly_rollup(production_df))
    # One full build plus one incremental refresh per week.
    assert len(monthly_summary.history()) == 3
