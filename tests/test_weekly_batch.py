"""Tests that the weekly job reaches the same final state wherever it is interrupted."""

from datetime import timedelta

import pytest

from pacehouse.files import Folder
from pacehouse.plans import extraction
from pacehouse.plans.loading import upsert_staging_to_production
from pacehouse.plans.staging import load_export_to_staging
from pacehouse.plans.summaries import refresh_weekly_rollup
from pacehouse.plans.weekly_batch import (
    Step,
    JobStopped,
    WeeklyJob,
    first_load_from_scratch,
    weekly_batch_run,
)
from pacehouse.quality.history import get_production_weekly_rollup
from pacehouse.quality.script_checks import ScriptCheck
from pacehouse.quality.standing_checks import validate_staged_batch
from pacehouse.quality.verdicts import CheckHalted
from pacehouse.sources.documents import flatten_pages
from pacehouse.warehouse import WarehouseBusy
from tests.support.compare import values
from tests.support.rows import RUN_AT, activity, at, body, land, log_entry, page

BEFORE = [(None, 1), ("1", 1), ("2", 1), ("2", 1)]
AFTER = [(None, 1), (None, 7), ("1", 5), ("2", 1), ("2", 1)]


@pytest.fixture(autouse=True)
def tables(source):
    land(
        source,
        activities=[activity(id, kudos_count=kudos) for id, kudos in BEFORE],
        api_pages=[page(1, body(1, kudos_count=5)), page(2, body(None, kudos_count=7))],
        last_extracted=[log_entry("2023-02-26")],
    )


def production(warehouse) -> list:
    return values(warehouse.activities(), "id", "kudos_count")


def assert_finished_once(warehouse) -> None:
    assert production(warehouse) == AFTER
    assert values(warehouse.watermark_log.read(), "last_updated") == [
        at("2023-02-26"),
        RUN_AT,
    ]
    assert values(warehouse.check_results.read(), "outcome") == ["warn"] * 3
    assert values(warehouse.monthly_summary.read(), "avg_kudos") == [1.0, 6.0]
    assert warehouse.staged().isEmpty()


def test_job_resumes_after_interruption_at_each_step(spark, warehouse, source):
    for step in Step:
        with pytest.raises(JobStopped):
            WeeklyJob(warehouse, stop_at=step).run(warehouse.input("api_pages"))
        is_loaded = step in (Step.LOAD_PUBLISHED, Step.SUMMARISED)
        assert production(warehouse) == (AFTER if is_loaded else BEFORE)
    weekly_batch_run(spark, source, warehouse.root)
    assert_finished_once(warehouse)


def test_halting_check_blocks_load_until_waived(spark, warehouse, source):
    for _ in range(2):
        with pytest.raises(CheckHalted, match="duplicate_ids FAILED"):
            weekly_batch_run(spark, source, warehouse.root, halt_on=["duplicate_ids"])
    assert production(warehouse) == BEFORE
    weekly_batch_run(spark, source, warehouse.root)
    assert production(warehouse) == AFTER


def test_configured_check_runs_on_staged_batch_and_can_halt_load(
    spark, warehouse, source
):
    check = ScriptCheck(
        "ids_filled",
        "SELECT count(id) FROM staged_activities",
        "SELECT 2",
        "equals",
        "halt",
    )
    land(source, validation_checks=[check._asdict()])
    with pytest.raises(CheckHalted, match="1.0 equals 2.0"):
        weekly_batch_run(spark, source, warehouse.root, with_configured_checks=True)
    assert production(warehouse) == BEFORE


@pytest.mark.parametrize("discarded", [False, True])
def test_next_run_completes_interrupted_batch_unless_discarded(
    spark, warehouse, tmp_path, discarded
):
    with pytest.raises(JobStopped):
        WeeklyJob(warehouse, stop_at=Step.LOGGED).run(warehouse.input("api_pages"))
    if discarded:
        WeeklyJob(warehouse).discard_unfinished()
    run_at = RUN_AT + timedelta(days=7)
    pages = [
        page(1, body(3, "2023-03-10"), run_at=run_at),
        page(2, body(1), run_at=run_at),
    ]
    weekly_batch_run(
        spark, land(tmp_path / "next week", api_pages=pages), warehouse.root
    )
    assert production(warehouse) == [*(BEFORE if discarded else AFTER), ("3", None)]


def test_batches_in_same_source_folder_are_processed_incrementally(
    spark, warehouse, source, monkeypatch
):
    def make_run_pages(
        offset_days: float, *documents: str, athlete_id: int = 1
    ) -> list[dict]:
        run_metadata = {
            "run_at": RUN_AT + timedelta(offset_days),
            "athlete_id": athlete_id,
        }
        return [
            page(number, text, **run_metadata)
            for number, text in enumerate(documents, start=1)
        ]

    def flatten_pages_spy(pages_df):
        parsed_page_counts.append(pages_df.count())
        return flatten_pages(pages_df)

    page_batches = [
        make_run_pages(0, body(10, None), athlete_id=2)
        + make_run_pages(0, body(11, "2030-01-01"), athlete_id=3),
        make_run_pages(0.1, body(12), athlete_id=4),
        make_run_pages(7, body(None, "2023-03-10"), body(13, "2023-03-09"), body(1)),
        [],
        make_run_pages(14, body(14, "2023-03-16")),
    ]
    parsed_page_counts, export_folders = [], set()
    monkeypatch.setattr(extraction, "flatten_pages", flatten_pages_spy)
    for pages in page_batches:
        weekly_batch_run(spark, land(source, api_pages=pages), warehouse.root)
        assert export_folders <= (
            export_folders := set(warehouse.exports.latest().folders)
        )

    assert parsed_page_counts == [4, 1, 3, 1]
    extracted_ids = [None, None, "1", "10", "11", "12", "13", "14"]
    assert values(warehouse.exports.read(), "id") == extracted_ids
    assert values(warehouse.activities(), "id") == [None, *extracted_ids, "2", "2"]
    runs = set(values(warehouse.input("api_pages"), "athlete_id", "run_at"))
    watermarks = values(warehouse.watermark_log.read(), "athlete_id", "last_updated")
    assert watermarks == sorted(runs | {(1, at("2023-02-26"))})


def test_individual_steps_match_full_job_despite_unrelated_exports(
    spark, warehouse, source
):
    job_args = (
        spark,
        land(source, activities=[activity("9", "2023-03-01")]),
        warehouse.root,
    )
    extraction.extract_new_activities(*job_args)
    extraction.export_activities_round_trip(*job_args)
    extraction.extract_with_lookback(*job_args)
    load_export_to_staging(*job_args, run_date=RUN_AT.date(), extracted=True)
    validate_staged_batch(*job_args)
    for run_load in (upsert_staging_to_production, weekly_batch_run):
        run_load(*job_args)
        assert production(warehouse) == [*AFTER, ("9", None)]


def test_empty_string_id_is_valid_upsert_key(spark, warehouse, source):
    land(
        source, activities=[activity("")], api_pages=[page(3, body("", kudos_count=4))]
    )
    weekly_batch_run(spark, source, warehouse.root)
    assert production(warehouse) == [*AFTER[:2], ("", 4), *AFTER[2:]]


def test_refreshes_dashboard_and_retrains_model_after_load_when_enabled(
    spark, warehouse, source
):
    weekly_batch_run(
        spark, source, warehouse.root, with_dashboard=True, with_retraining=True
    )
    assert (
        values(warehouse.table("dashboard_sample").read(), "id", "kudos_count") == AFTER
    )
    assert sum(name.startswith("dashboard_") for name in warehouse.table_names()) == 4
    assert warehouse.table("weekly_kudos_models").latest().batch == "1"


def test_drift_checks_use_stored_rollup_only_when_current(spark, warehouse, source):
    def uses_stored_rollup() -> bool:
        return all(
            "/weekly_rollup/" in file
            for file in get_production_weekly_rollup(warehouse).inputFiles()
        )

    job_args = (spark, land(source, staged_activities=[activity("3")]), warehouse.root)
    refresh_weekly_rollup(*job_args)
    assert not uses_stored_rollup()
    upsert_staging_to_production(*job_args)
    assert uses_stored_rollup()
    assert values(validate_staged_batch(*job_args), "history_mean") == [None, 1.0, 5.0]
    weekly_batch_run(*job_args)
    assert not uses_stored_rollup()


def test_concurrent_run_is_rejected_while_lease_is_held(spark, warehouse, source):
    with warehouse.lease(), pytest.raises(WarehouseBusy):
        weekly_batch_run(spark, source, warehouse.root)


def test_writes_no_tables_without_new_activities(spark, warehouse, source):
    land(source, last_extracted=[log_entry("2023-03-04")])
    assert values(weekly_batch_run(spark, source, warehouse.root), "avg_kudos") == [1.0]
    assert Folder(spark, warehouse.root).names("tables") == []


def test_initial_load_is_idempotent_and_seeds_watermark_once(spark, warehouse, source):
    for _ in range(2):
        load_summary_df = first_load_from_scratch(spark, source, warehouse.root)
    assert values(load_summary_df, "loaded_rows", "distinct_ids", "watermark") == [
        (2, 1, RUN_AT)
    ]
    assert values(warehouse.watermark_log.read(), "last_updated") == [
        at("2016-01-01"),
        RUN_AT,
    ]
    assert values(warehouse.check_results.read(), "outcome") == [
        "continue",
        "warn",
        "warn",
    ]
