"""Tests for incremental extraction: stop conditions, watermarks and export output."""

from pathlib import Path
from urllib.parse import urlparse

from pacehouse.plans.extraction import (
    export_activities_round_trip,
    extract_new_activities,
    extract_with_lookback,
)
from tests.support.awkward import NAMES
from tests.support.compare import values
from tests.support.failures import crash_on_publish
from tests.support.rows import RUN_AT, activity, at, body, land, log_entry, page

WATERMARK = "2023-02-26"


def land_extraction_inputs(source: str) -> None:
    pages = [
        page(1, body(1, "2023-03-04")),
        page(2, "<html>"),
        page(3, body(3, None)),
        page(4, body(40, "2023-03-01")),
        page(4, body(41, WATERMARK)),
        page(5, body(5, "2023-03-02")),
    ]
    land(
        source, api_pages=pages, last_extracted=[log_entry(WATERMARK), log_entry(None)]
    )


def test_extraction_stops_at_watermark_and_rerun_overwrites_export(
    spark, warehouse, source
):
    land_extraction_inputs(source)
    for _ in range(2):
        assert values(extract_new_activities(spark, source, warehouse.root), "id") == [
            "1",
            "3",
        ]
        assert values(warehouse.quarantine("pages").read(), "body") == ["<html>"]
        watermarks = values(warehouse.watermark_log.read(), "last_updated")
        assert watermarks == [None, at(WATERMARK), RUN_AT]

    (folder,) = warehouse.exports.latest().folders
    assert folder.endswith("=2023_03_05_export_file.csv")
    text = "".join(
        file.read_text() for file in Path(urlparse(folder).path).glob("part-*")
    )
    assert sorted(text.splitlines()) == [
        "1||||||Run||||||||||||||2023-03-04 00:00:00||||1",
        "3||||||Run||||||||||||||||||1",
    ]


def test_watermark_does_not_advance_when_export_fails(spark, warehouse, source):
    land_extraction_inputs(source)
    with crash_on_publish("exports"):
        extract_new_activities(spark, source, warehouse.root)
    assert not warehouse.watermark_log.exists()


def test_writes_no_export_or_watermark_without_new_activities(spark, warehouse, source):
    land(
        source,
        api_pages=[page(1, body(1, WATERMARK))],
        last_extracted=[log_entry(WATERMARK)],
    )
    assert extract_new_activities(spark, source, warehouse.root).isEmpty()
    assert not warehouse.exports.exists()
    assert not warehouse.watermark_log.exists()


def test_longer_lookback_captures_late_arriving_activities(spark, warehouse, source):
    start_dates = {
        1: "2023-01-01",
        2: "2023-01-03",
        3: "2023-01-04",
        4: None,
        None: "2023-01-09",
    }
    pages = [page(1, body(id, start_date)) for id, start_date in start_dates.items()]
    land(source, api_pages=pages, activities=[activity("9", "2023-01-10")])
    assert values(extract_with_lookback(spark, source, warehouse.root), "id") == ["3"]
    extract_with_lookback(spark, source, warehouse.root, lookback_days=8)
    assert values(warehouse.exports.read(), "id") == ["2", "3"]
    assert values(warehouse.quarantine("pages").read(), "reason") == [
        "no_id",
        "no_start_date",
    ]


def test_export_round_trip_preserves_leading_byte_order_mark(spark, source):
    land(source, activities=[activity("\ufeff1", name="")])
    assert values(export_activities_round_trip(spark, source), "id", "name") == [
        ("\ufeff1", None)
    ]


def test_export_round_trip_preserves_edge_case_values(spark, warehouse, source):
    texts = [*filter(None, NAMES), "\r", "\n", '"', '""', " ", "#", "\x00", "\\N", '|"']
    doubles = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1e23, 2e-3]
    rows = [
        activity(text, name=text, timezone=text, distance=doubles[index % len(doubles)])
        for index, text in enumerate(texts)
    ]
    rows += [
        activity("1", "0001-01-01"),
        activity("2", "1582-10-10"),
        activity("3", "9999-12-31"),
    ]
    land(source, activities=rows)
    columns = ("id", "name", "timezone", "distance")
    for _ in range(2):
        loaded_df = export_activities_round_trip(spark, source, warehouse.root)
    assert values(warehouse.exports.read(), *columns) == values(
        warehouse.activities(), *columns
    )
    assert loaded_df.drop("export_name").exceptAll(warehouse.activities()).isEmpty()
