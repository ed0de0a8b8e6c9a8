"""Tests for reports and audits on small inputs with manually calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from pacehouse.catalog import discover_jobs
from tests.support.rows import (
    activity,
    at,
    body,
    land,
    line,
    log_entry,
    message,
    page,
    record,
)


@pytest.fixture
def result(spark, source):
    """Return a helper that runs a job on the given tables and collects its rows in output order."""

    def run_job(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        df = discover_jobs()[name](spark, land(source, **tables))
        return [tuple(row) for row in df.select(*columns or "*").collect()]

    return run_job


def run(
    start, metres=None, seconds=None, elevation=None, athlete_count=None, **overrides
) -> dict:
    metrics = {
        "distance": metres,
        "moving_time": seconds,
        "athlete_count": athlete_count,
    }
    return activity(
        "1",
        start,
        total_elevation_gain=elevation and Decimal(elevation),
        **metrics | overrides,
    )


RUNS = [
    run(None, 1609.0),
    run("2022-02-28 23:59", 804.5, 1800.0, "0.5", 2),
    run("2022-01-01", 1609.0, 3600.0, "10.2", 1),
    run("2022-01-31", 804.5, 1799.0, "0.3", 2),
    run("2021-12-31"),
    run("2022-01-05", 99_999.0, type="run"),
]


def test_monthly_statistics_are_sorted(result):
    assert result("monthly_statistics", activities=RUNS) == [
        (date(2021, 12, 1), None, None, None, None, None),
        (date(2022, 1, 1), 2, 1, 11, 3, 2),
        (date(2022, 2, 1), 1, 1, 1, 2, 2),
        (None, 1, None, None, None, None),
    ]


def test_yearly_statistics_are_sorted_and_aggregated_before_rounding(result):
    assert result("yearly_statistics", activities=RUNS) == [
        (2021, None, None, None, None, None),
        (2022, 2, 2, 11, 5, 2),
        (None, 1, None, None, None, None),
    ]


def test_workouts_are_sorted_by_average_kudos_desc_nulls_first(result):
    samples = [
        ("", 1, 2.0),
        ("", 2, None),
        (None, 9, 3.0),
        (None, None, 4.0),
        ("1", None, 5.0),
    ]
    runs = [
        activity("1", workout_type=w, kudos_count=k, average_speed=s)
        for w, k, s in samples
    ]
    assert result("average_kudos_by_workout", activities=runs) == [
        ("1", None, 5.0),
        (None, 9.0, 3.5),
        ("", 1.5, 2.0),
    ]


KUDOS = {
    "2021-12-31": 50,
    "2022-01-01": 4,
    "2022-01-03": 8,
    "2022-03-01": 7,
    "2022-12-31": 10,
}
WEEKLY_RUNS = [activity("1", day, kudos_count=kudos) for day, kudos in KUDOS.items()]


def test_week_number_groups_new_years_day_with_december(result):
    assert sorted(
        result("weekly_kudos_change_by_week_number", activities=WEEKLY_RUNS)
    ) == [
        (1, None, 8, None, 0),
        (9, None, 7, 8, -13),
        (52, None, 14, 7, 100),
    ]


def test_week_start_orders_new_years_day_first(result):
    assert sorted(
        result("weekly_kudos_change_by_week_start", activities=WEEKLY_RUNS)
    ) == [
        (date(2021, 12, 27), None, 4, None, 0),
        (date(2022, 1, 3), None, 8, 4, 100),
        (date(2022, 2, 28), None, 7, 8, -13),
        (date(2022, 12, 26), None, 10, 7, 43),
    ]


def test_drift_checks_use_per_athlete_baseline(result):
    weeks = [
        ("2022-06-06", 1, 10),
        ("2022-06-13", 2, 20),
        ("2022-08-01", 3, 30),
        (None, 9, 0),
    ]
    history = [
        activity("1", day, kudos_count=k)
        for day, count, k in weeks
        for _ in range(count)
    ]
    staged = [activity("2", kudos_count=25)] * 4 + [activity("3", athlete_id=2)]
    assert sorted(
        result("athlete_drift_checks", activities=history, staged_activities=staged)
    ) == [
        (1, 4, 25.0, 3, 2.0, 0.5, False, True),
        (2, 1, None, 0, None, None, False, False),
    ]


def test_distribution_drift_computes_ks_statistic(result):
    history, staged = (
        [activity("1", kudos_count=n) for n in kudos]
        for kudos in ([1, 2, 2, 3], [2, 5])
    )
    rows = result("distribution_drift", activities=history, staged_activities=staged)
    assert ("kudos_count", 2, 4, 0.5, pytest.approx(1.224 * 0.75**0.5), True) in rows
    assert ("distance", 0, 0, None, None, False) in rows


def test_missed_activities_reports_skipped_documents_with_unknown_ids(result):
    starts = ["2023-03-04", "2023-02-26", "2023-03-02", "2023-02-01", "2023-02-01"]
    rows = result(
        "missed_activities",
        api_pages=[
            page(id, body(id, start)) for id, start in enumerate(starts, start=1)
        ],
        last_extracted=[log_entry("2023-02-26")],
        activities=[activity("4", athlete_id=9)],
        export_lines=[line(record("5"))],
    )
    assert sorted(rows) == [
        (1, "2", at("2023-02-26"), "behind_watermark"),
        (1, "3", at("2023-03-02"), "beyond_stop"),
    ]


def test_rollback_restores_version_before_last_load(result):
    lines = [
        line(record("1", kudos_count=5)),
        line("torn"),
        line(record("2"), "2023-01-29"),
    ]
    stored = [activity("1", kudos_count=1)] * 2 + [activity(None)]
    assert sorted(
        result("publish_and_roll_back", activities=stored, export_lines=lines)
    ) == [
        (0, "initial", None, 3, 1, 2),
        (1, "load", date(2023, 1, 22), 2, 1, 5),
        (2, "load", date(2023, 1, 29), 3, 2, 5),
        (3, "rollback", None, 2, 1, 5),
    ]


def test_monthly_summary_stddev_is_null_for_single_value(result):
    kudos = [
        ("2022-01-01", 1),
        ("2022-01-31", 2),
        ("2022-02-01", 3),
        ("2022-02-02", None),
    ]
    runs = [activity("1", day, kudos_count=count) for day, count in kudos]
    rows = result("build_monthly_summary", "avg_kudos", "std_kudos", activities=runs)
    assert sorted(rows) == [(1.5, 0.7), (3.0, None)]


def test_weekly_batch_restart_loads_and_logs_exactly_once(result):
    rows = result(
        "weekly_batch_restart",
        activities=[activity("1", kudos_count=1), activity(None, kudos_count=1)],
        api_pages=[page(1, body(1, kudos_count=5)), page(2, body(None, kudos_count=7))],
        last_extracted=[log_entry("2023-02-26")],
    )
    assert rows == [(1, 3, 2, 13, 2, at("2023-03-05"))]


def make_weekly_activities(
    counts: list[int], kudos: list[int | None] | None = None
) -> list[dict]:
    """Build ``counts[i]`` activities for week ``i``, starting on 6 June 2022."""
    return [
        activity(
            "1",
            at("2022-06-06") + timedelta(weeks=week),
            kudos_count=kudos and kudos[week],
        )
        for week, count in enumerate(counts)
        for _ in range(count)
    ]


def test_metric_baseline_weights_weeks_equally(result):
    staged = [activity("2", kudos_count=25), activity("3", type="Ride", kudos_count=1)]
    history = make_weekly_activities([5, 1, 1, 1], [10, 20, None, 30])
    rows = result("all_metrics_drift", activities=history, staged_activities=staged)
    assert len(rows) == 2 * 15
    assert ("Run", "kudos_count", 25.0, 3, 20.0, 0.5, True) in rows
    assert ("Ride", "kudos_count", 1.0, 0, None, None, False) in rows


def test_clipped_baseline_removes_outliers_iteratively(result):
    rows = result(
        "clipped_drift_baseline",
        activities=make_weekly_activities([1] * 20 + [10, 100]),
    )
    assert rows == [(1, 20, 2, 2, 1.0, 0.0)]


def test_backtest_scores_each_week_against_prior_weeks_only(result):
    history = make_weekly_activities([1, 2, 3, 2], [10, None, 10, 50])
    assert [
        row[2:] for row in sorted(result("drift_check_backtest", activities=history))
    ] == [
        (1, 10.0, 0, None, None, False),
        (2, None, 1, None, None, False),
        (3, 10.0, 2, pytest.approx(1.5 / 0.5**0.5), None, True),
        (2, 50.0, 3, 0.0, None, False),
    ]


def test_volume_drift_counts_empty_weeks_up_to_global_latest_week(result):
    history = [
        *make_weekly_activities([2, 1]),
        activity("2", "2022-06-20", athlete_id=2),
    ]
    assert sorted(result("volume_drift_with_empty_weeks", activities=history)) == [
        (1, 3, 1, 1.0, 1.0, 0, 1.0, True),
        (2, 1, 0, 1.0, None, 0, None, False),
    ]


def test_column_profile_counts_code_points_and_distinguishes_empty_from_null(result):
    stored = [
        activity("1", "1970-01-02", name=name) for name in ("é🏃", "é🏃", "", None)
    ]
    rows = result("column_profile", activities=stored)
    assert len(rows) == 50
    assert ("activities", "name", 4, 1, 2, None, None, 2) in rows
    assert ("activities", "start_date", 4, 0, 1, 86_400.0, 86_400.0, None) in rows
    assert ("staged_activities", "id", 0, 0, 0, None, None, None) in rows


def test_key_inventory_uses_last_value_of_each_top_level_key(result):
    bodies = ['[{"id":1,"id":"1","map":{"id":2}}]', '[{"id":2,"ID":null}]', "[]"]
    assert sorted(
        result("document_key_inventory", api_pages=[page(1, text) for text in bodies])
    ) == [
        ("ID", "null", 1, 0.5, False),
        ("id", "number", 1, 0.5, True),
        ("id", "string", 1, 0.5, True),
        ("map", "object", 1, 0.5, False),
    ]


def test_distinguishes_exact_duplicates_from_conflicts_per_table(result):
    stored = [
        activity("1"),
        activity("1"),
        activity("2"),
        activity(None),
        activity(None, name=""),
    ]
    rows = result(
        "duplicate_activity_ids", activities=stored, staged_activities=[activity("2")]
    )
    assert set(rows) == {("activities", "1", 2, 1), ("activities", None, 2, 2)}


def test_reconciliation_compares_latest_feed_and_export_records(result):
    feed = [("1", "2023-01-11", 7), ("1", "2023-01-10", 1), ("2", "2023-01-10", 1)]
    exports = [("1", "2023-01-29", 4), ("1", "2023-01-22", 9), ("3", "2023-01-22", 1)]
    rows = result(
        "reconcile_feed_with_exports",
        activity_feed=[message(id, day, kudos_count=kudos) for id, day, kudos in feed],
        export_lines=[
            line(record(id, kudos_count=kudos), day) for id, day, kudos in exports
        ],
    )
    assert rows == [(1, 1, 1, 1, 1, 3)]


def test_upsert_change_report_lists_changed_columns(result):
    stored = [activity("1", name="a", kudos_count=1), activity("2"), activity("2")]
    staged = [
        activity("1", name="A"),
        activity("2"),
        activity("3"),
        activity("3"),
        activity(None),
    ]
    assert sorted(
        result("upsert_change_report", activities=stored, staged_activities=staged)
    ) == [
        ("1", 1, 1, "changed", "name,kudos_count"),
        ("2", 1, 2, "unchanged", ""),
        ("3", 2, 0, "new", None),
    ]


def test_streaks_span_year_boundary_and_break_ties_by_earliest_start(result):
    days = ["2021-12-31", "2022-01-09", "2022-01-17", "2022-01-24", "2022-02-07"]
    stored = [activity("1", day) for day in days] + [
        activity("2", "2022-01-31", athlete_id=2)
    ]
    assert sorted(result("activity_streaks", activities=stored)) == [
        (1, 5, 3, 2, date(2021, 12, 27), 1),
        (2, 1, 1, 1, date(2022, 1, 31), 0),
    ]


def test_weekly_kudos_change_treats_empty_previous_week_as_zero(result):
    rows = sorted(result("athlete_weekly_kudos_change", activities=WEEKLY_RUNS))
    assert [row[2:] for row in rows] == [
        (date(2021, 12, 27), 54, 0, None),
        (date(2022, 1, 3), 8, 54, pytest.approx(-4600 / 54)),
        (date(2022, 2, 28), 7, 0, None),
        (date(2022, 12, 26), 10, 0, None),
    ]


def test_dashboard_totals_distinguish_null_year_from_grand_total(result):
    runs = [
        run("2022-01-01", 1609.0, 3600.0, kudos_count=2),
        run(None, 3218.0, athlete_id=2),
    ]
    rows = result("dashboard_totals", activities=runs)
    assert len(rows) == 12
    assert (True, True, True, None, None, None, 2, 2, 3.0, 1.0, 2.0) in rows
    assert (False, True, True, None, None, None, 1, 1, 2.0, None, None) in rows


def test_country_grouping_ignores_case_and_padding(result):
    samples = [(" PERÚ ", 1, 1), ("perú", 2, 2), ("", 1, 1), (None, None, 1)]
    stored = [
        activity("1", location_country=c, kudos_count=k, athlete_id=a)
        for c, k, a in samples
    ]
    assert set(result("kudos_by_country_and_month", activities=stored)) == {
        ("perú", date(2022, 6, 1), 2, 2, 3, 1.5, 0.75),
        (None, date(2022, 6, 1), 2, 1, 1, 1.0, 0.25),
    }


def make_activities_at(*points: tuple[float, float, int | None]) -> list[dict]:
    return [
        activity("1", lat=lat, lng=lng, kudos_count=kudos) for lat, lng, kudos in points
    ]


def test_map_tiles_floor_indices_and_skip_invalid_coordinates(result):
    stored = make_activities_at((-0.001, 0.5, 3), (0.0, 0.0, 9), (91.0, 1.0, 9))
    assert sorted(result("kudos_map_tiles", activities=stored)) == [
        (1, -1, 0, 1, 1, 3, 3.0),
        (16, -1, 8, 1, 1, 3, 3.0),
        (256, -1, 128, 1, 1, 3, 3.0),
    ]


def test_hotspots_connect_dense_cells_diagonally_but_not_through_sparse_cells(result):
    cells = [(64, 64)] * 5 + [(65, 63)] * 5 + [(66, 62)] * 4 + [(67, 61)] * 5
    stored = make_activities_at(*((y / 64, x / 64, y) for y, x in cells))
    assert sorted(result("hotspot_regions", activities=stored)) == [
        (64, 64, 2, 10, 1, 64.5),
        (67, 61, 1, 5, 1, 67.0),
    ]


def test_home_uses_southernmost_cell_on_tie_and_50_km_radius(result):
    # The last two points are 48.6 and 50.9 km from the centre of the first cell.
    stored = make_activities_at(
        (10.0, 10.06, 1), (10.0, 10.06, 2), (10.5, 10.06, 6), (10.52, 10.06, 9)
    )
    assert result("kudos_home_and_away", activities=stored) == [
        (1, 80, 80, 3, 1, 3.0, 9.0)
    ]


def test_start_point_is_reassigned_after_centroid_update(result):
    stored = make_activities_at(
        *[(10.125, 10.5, 1)] * 3, (10.9375, 10.5, 2), (11.0625, 10.5, None)
    )
    assert sorted(result("start_point_clusters", activities=stored)) == [
        (1, 10.125, 10.5, 3, 1.0),
        (2, 11.0, 10.5, 2, 2.0),
    ]


def test_local_hours_apply_dst_and_require_exact_time_zone_names(result):
    stored = [
        activity("1", "2022-07-03 23:30", timezone="Europe/London", kudos_count=1),
        activity("1", "2022-01-02 23:30", timezone="Europe/London"),
        activity("1", timezone="europe/london", kudos_count=3),
        activity("1", None, timezone="Europe/London"),
    ]
    rows = result("kudos_by_local_hour", activities=stored)
    assert set(rows) == {(1, 0, 1, 1.0), (7, 23, 1, None), (None, None, 2, 3.0)}


def test_words_are_deduplicated_per_title_and_require_five_activities(result):
    titles = [("Hill-hill 5K", 4)] * 5 + [("flat flat", 0)] * 4 + [(None, 0)]
    stored = [activity("1", name=name, kudos_count=kudos) for name, kudos in titles]
    rows = result("kudos_by_name_word", activities=stored)
    assert sorted(rows) == [("5k", 5, 1, 4.0, 2.0), ("hill", 5, 1, 4.0, 2.0)]


def test_correlation_is_null_for_constant_column(result):
    pairs = [(10.0, 1), (20.0, 3), (30.0, 2), (99.0, None)]
    stored = [
        activity("1", distance=d, kudos_count=k, athlete_count=1) for d, k in pairs
    ]
    rows = result("kudos_correlations", activities=stored)
    assert (None, "distance", 3, pytest.approx(0.5), pytest.approx(0.05)) in rows
    assert (None, "athlete_count", 3, None, None) in rows
    assert (None, "suffer_score", 0, None, None) in rows


def test_rolling_training_load_windows_include_inactive_days(result):
    seconds = {
        "2022-01-01": 3600.0,
        "2022-01-07": 7200.0,
        "2022-01-08": 3600.0,
        "2022-01-29": None,
    }
    stored = [run(day, seconds=duration) for day, duration in seconds.items()]
    assert [
        row[2:] for row in sorted(result("rolling_training_load", activities=stored))
    ] == [
        (1.0, 1.0, 1.0, 4.0),
        (2.0, 3.0, 3.0, 4.0),
        (1.0, 3.0, 4.0, 3.0),
        (0.0, 0.0, 3.0, 0.0),
    ]


def test_prior_year_to_date_miles_carry_forward_through_empty_months(result):
    metres = {
        "2021-01-31": 1609.0,
        "2021-04-30": 3218.0,
        "2022-03-01": 6436.0,
        "2022-04-01": None,
    }
    stored = [run(day, distance) for day, distance in metres.items()]
    assert sorted(result("year_to_date_miles", activities=stored)) == [
        (1, date(2021, 1, 1), 1.0, 1.0, 0.0),
        (1, date(2021, 4, 1), 2.0, 3.0, 0.0),
        (1, date(2022, 3, 1), 4.0, 4.0, 1.0),
        (1, date(2022, 4, 1), 0.0, 4.0, 3.0),
    ]


def test_kudos_as_of_age_uses_inclusive_cutoff_and_ignores_nulls(result):
    readings = {"2023-01-10 14:00": 2, "2023-01-10 14:01": 5, "2023-01-11 08:00": None}
    feed = [
        message("1", received_at, kudos_count=kudos)
        for received_at, kudos in readings.items()
    ]
    rows = result(
        "kudos_as_of_age", "age_hours", "kudos_count", "matured", activity_feed=feed
    )
    assert sorted(rows) == [(6, 2, True), (24, 5, True), (168, 5, False)]


def test_stream_deduplicates_by_message_id_not_payload(result):
    feed = [
        message(None, "2023-01-10", message_id=message_id) for message_id in (7, 8, 7)
    ]
    rows = result("stream_drop_redeliveries", "message_id", activity_feed=feed)
    assert sorted(rows) == [(7,), (8,)]


def test_gap_of_exactly_ten_minutes_extends_request_burst(result):
    times = [at(f"2023-03-05 00:{time}") for time in ("00:00", "10:00", "20:01")]
    pages = [
        page(number, None, fetched_at=time)
        for number, time in enumerate(times, start=1)
    ]
    assert sorted(result("stream_request_bursts", api_pages=pages)) == [
        (1, times[0], times[1], 2, 1, 2),
        (1, times[2], times[2], 1, 3, 3),
    ]
