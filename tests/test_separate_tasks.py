"""Test extraction, staging, load and refresh as separate tasks that share only persisted tables."""

from datetime import date

import pytest

from pacehouse.catalog import discover_jobs
from pacehouse.learning.weekly_models import MODEL_TABLE
from pacehouse.plans.consumers import read_dashboard_views
from pacehouse.plans.loading import (
    refresh_after_weekly_load,
    upsert_staging_to_production,
)
from pacehouse.plans.staging import stage_extracted_export, stage_extraction
from pacehouse.plans.weekly_batch import weekly_batch_run
from pacehouse.quality.standing_checks import validate_staged_batch
from pacehouse.reports.dashboard import (
    COUNTRY_TABLE,
    DASHBOARD_TABLES,
    TOTALS_TABLE,
    refresh_dashboard,
)
from pacehouse.reports.maps import MAP_TABLE
from pacehouse.schema import ACTIVITY_SCHEMA
from tests.support.compare import values
from tests.support.failures import crash_on_publish
from tests.support.rows import activity, at, body, land, line, page, record

SUNDAY = date(2023, 3, 5)
MONDAY = date(2023, 3, 6)
# Synthetic title containing every character that requires quoting in an export.
TITLE = ' a|b "c"\r\n\\é '
LOADED = [(None, None), (None, None), ("", None), ("1", 2)]


@pytest.fixture
def two_dates(spark, source, root):
    pages = [
        page(1, body(1, name=TITLE, kudos_count=1)),
        page(2, body("", name="")),
        page(3, body(None, None)),
        page(3, body(None, None)),
        page(1, body(1, kudos_count=2), run_at=at("2023-03-06 00:10")),
    ]
    return spark, land(source, api_pages=pages), root


@pytest.fixture
def moved_run(spark, source, root):
    original = activity(
        "1", location_country="Peru", lat=-12.0, lng=-77.0, kudos_count=1
    )
    updated = activity(
        "1", location_country=" CHILE ", lat=-33.5, lng=-70.5, kudos_count=4
    )
    return (
        spark,
        land(
            source, activities=[original], staged_activities=[updated, activity(None)]
        ),
        root,
    )


def get_country_stats(views_df) -> list:
    return values(
        views_df.filter("view_name = 'country'"),
        "country",
        "activity_count",
        "avg_kudos",
    )


def test_every_date_is_staged_unchanged_and_rerun_overwrites_staging(
    two_dates, warehouse
):
    for _ in range(2):
        assert values(
            stage_extracted_export(*two_dates), "export_date", "id", "name"
        ) == [
            (SUNDAY, None, None),
            (SUNDAY, None, None),
            (SUNDAY, "", None),
            (SUNDAY, "1", TITLE),
            (MONDAY, "1", None),
        ]
        assert values(warehouse.staged(), "id") == [None, None, "", "1"]
    assert stage_extraction(warehouse, MONDAY).schema == ACTIVITY_SCHEMA
    with pytest.raises(LookupError):
        stage_extraction(warehouse, date(2023, 3, 7))


def test_dates_are_validated_and_loaded_oldest_first(two_dates, warehouse):
    for _ in (SUNDAY, MONDAY):
        stage_extracted_export(*two_dates)
        assert validate_staged_batch(*two_dates).count() == 3
        upsert_staging_to_production(*two_dates)
    stage_extraction(warehouse, SUNDAY)
    assert (
        values(upsert_staging_to_production(*two_dates), "id", "kudos_count") == LOADED
    )


def test_weekly_job_loads_only_pending_dates(two_dates, warehouse):
    for task in (
        stage_extracted_export,
        upsert_staging_to_production,
        weekly_batch_run,
    ):
        task(*two_dates)
    assert values(warehouse.activities(), "id", "kudos_count") == LOADED


@pytest.mark.parametrize("failing", [TOTALS_TABLE, MODEL_TABLE])
def test_failed_refresh_resumes_without_reloading(moved_run, warehouse, failing):
    with crash_on_publish(failing, skip=1):
        refresh_after_weekly_load(*moved_run)
    views_df = refresh_after_weekly_load(*moved_run)

    assert get_country_stats(views_df) == [(None, 1, None), ("chile", 1, 4.0)]
    assert values(views_df.filter("cells_per_degree = 1"), "cell_y", "cell_x") == [
        (-34, -71)
    ]
    assert values(warehouse.table(COUNTRY_TABLE).read(0), "country") == ["peru"]
    assert values(warehouse.monthly_summary.read(), "avg_kudos") == [4.0]
    assert set(values(warehouse.table(MODEL_TABLE).read(), "model")) == {1}
    assert warehouse.table(MAP_TABLE).latest().partitions() == ["1", "16", "256"]
    for name in ("production", *DASHBOARD_TABLES):
        assert warehouse.table(name).latest().number == 1


def test_weekly_job_refreshes_all_existing_downstream_tables(
    moved_run, source, warehouse
):
    refresh_after_weekly_load(*moved_run)
    land(source, api_pages=[page(1, body(1, location_country="Cuba", kudos_count=9))])
    weekly_batch_run(*moved_run)
    assert get_country_stats(read_dashboard_views(warehouse)) == [
        (None, 1, None),
        ("cuba", 1, 9.0),
    ]
    assert set(values(warehouse.table(MODEL_TABLE).read(), "model")) == {1, 2}


def test_other_loads_refresh_existing_dashboard_without_creating_model(
    moved_run, source, warehouse
):
    land(source, export_lines=[line(record("4"))])
    refresh_dashboard(warehouse)
    is_grand_total = "all_years AND all_types AND all_countries"
    expected_counts = {
        "upsert_staging_to_production": 2,
        "catch_up_missed_weeks": 3,
        "repair_duplicate_ids": 2,
    }
    for name, count in expected_counts.items():
        discover_jobs()[name](*moved_run)
        assert values(
            read_dashboard_views(warehouse).filter(is_grand_total), "activity_count"
        ) == [count]
    assert not warehouse.table(MODEL_TABLE).exists()
