"""Test that streams match their specifications regardless of arrival order, batching or crashes."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from pacehouse.catalog import discover_jobs
from pacehouse.parallel import run_concurrently
from pacehouse.sources.inputs import stream_input
from pacehouse.streaming.extremes import EVENT_COLUMNS, track_min_max_changes
from pacehouse.streaming.ingest import ExportLoad, PageIngest
from pacehouse.streaming.live_tables import LiveMonthlySummary
from pacehouse.streaming.request_metrics import RequestBursts
from pacehouse.warehouse import Warehouse
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_same_rows, query, run_specification, values
from tests.support.failures import crash_on_publish
from tests.support.rows import RUN_AT, activity, make_dataframe, land, message, page

STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMING_TABLES = ("api_pages", "export_lines", "activity_feed")
NUM_BATCHES = 4


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Return each stream's warehouse and result after one restart per randomly ordered batch.

    Tables are compacted during the runs, and the final restart has no new input.
    """
    base_dir = tmp_path_factory.mktemp("streams")
    tables = edge_case_tables(seed=2)
    source = land(
        base_dir / "source",
        **{t: rows for t, rows in tables.items() if t not in STREAMING_TABLES},
    )
    for table in STREAMING_TABLES:
        random.Random(1).shuffle(tables[table])
    runs = [
        partial(job, spark, source, str(base_dir / name))
        for name, job in STREAMS.items()
    ]
    with pytest.MonkeyPatch.context() as patch:
        for module in ("table", "production"):
            patch.setattr(f"pacehouse.warehouse.{module}.MAX_PIECES", 2)
        for batch_index in range(NUM_BATCHES):
            land(
                source,
                **{
                    table: tables[table][batch_index::NUM_BATCHES]
                    for table in STREAMING_TABLES
                },
            )
            run_concurrently(spark, *runs)
    return {
        name: (Warehouse(spark, source, base_dir / name), result)
        for name, result in zip(STREAMS, run_concurrently(spark, *runs), strict=True)
    }


def test_invalid_rows_are_quarantined_exactly_once(followed):
    warehouse, _ = followed["stream_ingest_pages"]
    start_dates = run_specification(warehouse.source, "flattened_documents")[
        "start_date"
    ]
    invalid_count = warehouse.input("api_pages").count() - len(start_dates.drop_null())
    assert PageIngest(warehouse).quarantined().count() == invalid_count

    warehouse, _ = followed["stream_load_exports"]
    rejected_df = ExportLoad(warehouse).quarantined().drop("line")
    assert_same_rows(
        rejected_df, run_specification(warehouse.source, "export_reject_report")
    )

    warehouse, _ = followed["stream_upsert_production"]
    null_id_messages = query(
        warehouse.source, "SELECT DISTINCT * FROM activity_feed WHERE id IS NULL"
    )
    assert_same_rows(warehouse.quarantine("messages").read(), null_id_messages)


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("stream_upsert_production", "production"),
        ("stream_monthly_summary", "live_monthly_summary"),
        ("stream_weekly_counts", "weekly_counts"),
        ("stream_drift_alerts", "drift_alerts"),
        ("stream_kudos_gains", "kudos_readings"),
    ],
)
def test_micro_batch_replay_is_idempotent(spark, source, root, name, last_table):
    initial_messages = [
        message("2", "2023-01-17", kudos_count=5),
        message("1", "2023-01-11", kudos_count=3),
    ]
    late_messages = [
        message("2", "2023-01-11", kudos_count=9),
        message("1", "2023-01-12", "2023-02-01", kudos_count=1),
        message("3", "2023-01-12", kudos_count=2),
        initial_messages[0],
    ]
    land(
        source,
        activities=[activity("1", kudos_count=7)],
        activity_feed=initial_messages,
    )
    STREAMS[name](spark, source, root)
    land(source, activity_feed=late_messages)
    for after_publish in (False, True):
        with crash_on_publish(last_table, after_publish):
            STREAMS[name](spark, source, root)
    land(source, activity_feed=late_messages)
    assert_same_rows(
        STREAMS[name](spark, source, root), run_specification(source, name)
    )


def test_huge_distances_are_added_and_retracted_without_precision_loss(
    spark, source, root
):
    land(
        source,
        activities=[activity("1", distance=1609.0), activity("2", distance=1e300)],
    )
    for day, distance, expected_miles in (
        (11, 1.2e22, pytest.approx(1.2e22 / 1609)),
        (12, 3218.0, 3),
    ):
        update = message("2", f"2023-01-{day}", "2022-06-01", distance=distance)
        summary_df = STREAMS["stream_monthly_summary"](
            spark, land(source, activity_feed=[update]), root
        )
        assert values(summary_df, "total_miles_ran") == [expected_miles]


def test_state_changes_are_not_parsed_from_json(warehouse, source, capsys):
    land(source, activities=[activity("1")])
    LiveMonthlySummary(warehouse).output.explain(extended=True)
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInPandasWithState" in plan and "from_json" not in plan


def test_edge_case_keys_and_slots_round_trip_and_duplicates_emit_no_changes(
    spark, source, root
):
    def collect_changes(*events: tuple) -> dict:
        feed = [
            message(key, "2023-01-11", type=slot, name=value)
            for key, slot, value in events
        ]
        stream_df = stream_input(
            spark, land(source, activity_feed=feed), "activity_feed"
        )
        changes_df = track_min_max_changes(
            stream_df["id", "type", "name"].toDF(*EVENT_COLUMNS), 0
        )
        emitted_rows = []
        writer = changes_df.writeStream.foreachBatch(
            lambda df, _: emitted_rows.extend(df.collect())
        )
        writer = writer.outputMode("update").trigger(availableNow=True)
        writer.start(checkpointLocation=root).awaitTermination()
        return {(row.key, row.sign): row.slots for row in emitted_rows}

    # Synthetic value containing characters that text formats must escape.
    special = '"\\,\n\x00é🏃'
    initial_events = [
        (None, "", "b"),
        ("", None, ""),
        (special, special, special),
        (special, special, "z"),
    ] * 2
    assert collect_changes(*initial_events) == {
        (None, 1): {"": ("b", "b")},
        ("", 1): {"null": ("", "")},
        (special, 1): {special: (special, "z")},
    }
    assert collect_changes(*initial_events) == {}
    assert collect_changes(*initial_events, (None, "", "a")) == {
        (None, -1): {"": ("b", "b")},
        (None, 1): {"": ("a", "b")},
    }


@pytest.mark.parametrize("name", ["monthly_summary", "drift_alerts", "kudos_gains"])
def test_micro_batch_does_not_read_production_or_earlier_partitions(
    spark, source, root, name
):
    history = [activity(str(n), kudos_count=n) for n in range(50)]
    feed = [message(str(n), "2023-01-11", kudos_count=n) for n in range(40, 60)]
    STREAMS[f"stream_{name}"](
        spark, land(source, activities=history, activity_feed=feed), root
    )
    new_messages = [
        message(id, "2023-01-18", kudos_count=1) for id in ("7", "55", "new")
    ]
    land(source, activity_feed=new_messages)
    expected = run_specification(source, f"stream_{name}")

    # Corrupt the old files so that any attempt to read them fails.
    old_file_patterns = (
        "source/activities.parquet/*",
        "*/tables/*_seeds/data/*/p*",
        "**/day=2023-01-11/p*",
    )
    for file in (
        file
        for pattern in old_file_patterns
        for file in Path(root).parent.glob(pattern)
    ):
        file.write_bytes(b"damaged")
    assert_same_rows(STREAMS[f"stream_{name}"](spark, source, root), expected)


def test_small_batches_never_rewrite_production(spark, warehouse, source):
    land(source, activities=[activity("1"), activity("2")])
    for kudos in range(40):
        warehouse.production.put(
            make_dataframe(spark, [activity("1", kudos_count=kudos)])
        )
    first_version, *_, latest_version = warehouse.production.history()
    assert (
        latest_version.folders == first_version.folders
        and len(latest_version.overlays) < 10
    )
    assert values(warehouse.activities(), "id", "kudos_count") == [
        ("1", 39),
        ("2", None),
    ]


def test_running_stream_merges_two_bursts_when_late_request_arrives(warehouse, source):
    def make_requests(*minute_offsets: int) -> list[dict]:
        return [
            page(1, None, fetched_at=RUN_AT + timedelta(minutes=offset))
            for offset in minute_offsets
        ]

    land(source, api_pages=make_requests(0, 20))
    job = RequestBursts(warehouse)
    streaming_query = job.start(every=timedelta(seconds=0.2))
    try:
        streaming_query.processAllAvailable()
        assert values(job.result(), "request_count") == [1, 1]
        land(source, api_pages=make_requests(10))
        streaming_query.processAllAvailable()
        assert values(job.result(), "request_count") == [3]
    finally:
        streaming_query.stop()
