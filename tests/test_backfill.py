"""Tests that backfills use the correct source document and keep the production table usable."""

from itertools import zip_longest

import pytest

from pacehouse.catalog import discover_jobs
from pacehouse.plans.backfill import backfill_new_fields, widen_schema
from pacehouse.schema import ACTIVITY_SCHEMA
from pacehouse.sources.extra_fields import ExtraField
from tests.support.compare import values
from tests.support.failures import crash_on_publish
from tests.support.rows import activity, at, body, land, line, message, page, record

NEW_COLUMNS = ("commute", "average_watts", "summary_polyline")
ALL_NULLS = (None, None, None)

# Synthetic JSON object members, mostly deliberate edge cases, mapped to expected column values.
JSON_FIELD_CASES = {
    r'"commute":true,"average_watts":7,"map":{"summary_polyline":"a\\\"\u00e9"}': (
        True,
        7.0,
        'a\\"é',
    ),
    '"commute":"true","average_watts":"7","map":{"summary_polyline":7}': ALL_NULLS,
    '"commute":1,"average_watts":1e999,"map":{"summary_polyline":""}': (None, None, ""),
    '"Commute":true,"summary_polyline":"a","map":[{"summary_polyline":"a"}]': ALL_NULLS,
    r'"average_watts":-2.5e1,"map":"{\"summary_polyline\":\"a\"}"': (None, -25.0, None),
    '"commute":true,"commute":false,"average_watts":1,"average_watts":null': (
        False,
        None,
        None,
    ),
    '"map":{"summary_polyline":"a"},"map":{"inner":{"summary_polyline":"b"}}': ALL_NULLS,
    '"map":{"summary_polyline":1,"summary_polyline":" b "}': (None, None, " b "),
    f'"map":{{"deep":{"[" * 1500}{"]" * 1500},"summary_polyline":"[{{"}}': (
        None,
        None,
        "[{",
    ),
}


def test_type_mismatch_nulls_only_affected_column(spark, source):
    pages = [
        page(id, f'[{{"id":{id},{members}}}]')
        for id, members in enumerate(JSON_FIELD_CASES)
    ]
    stored = [activity(str(id)) for id in range(len(JSON_FIELD_CASES))]
    df = backfill_new_fields(spark, land(source, activities=stored, api_pages=pages))
    assert [row[1:] for row in values(df, "id", *NEW_COLUMNS)] == list(
        JSON_FIELD_CASES.values()
    )


def test_backfill_is_atomic_and_uses_latest_fetch_for_same_athlete(
    spark, source, warehouse
):
    later = at("2023-03-05 01:00")
    pages = [
        page(1, body(1, average_watts=1), fetched_at=later),
        page(1, body("1", average_watts=2), fetched_at=later),
        page(1, body(1, average_watts=3, commute=True)),
        page(2, body(None, commute=True)),
        page(3, body(9, commute=True)),
    ]
    stored = [activity("1"), activity("1"), activity("1", athlete_id=2), activity(None)]
    job_args = (spark, land(source, activities=stored, api_pages=pages), warehouse.root)
    with crash_on_publish("production"):
        backfill_new_fields(*job_args)
    assert warehouse.production.read().schema == ACTIVITY_SCHEMA
    for _ in range(2):
        assert values(
            backfill_new_fields(*job_args), "athlete_id", "id", *NEW_COLUMNS
        ) == [
            (1, None, *ALL_NULLS),
            (1, "1", None, 2.0, None),
            (1, "1", None, 2.0, None),
            (2, "1", *ALL_NULLS),
        ]


def test_second_backfill_adds_fields_that_models_can_read(spark, source, warehouse):
    payload = body(1, commute=True, gear={"id": 4}, uploaded="2023-03-01T09:00:00Z")
    model = {
        "model_name": "gear",
        "stage": 1,
        "script": "SELECT gear_id FROM activities",
    }
    land(
        source,
        activities=[activity("1")],
        api_pages=[page(1, payload)],
        model_scripts=[model],
    )
    job_args = (spark, source, warehouse.root)
    backfill_new_fields(*job_args)
    df = backfill_new_fields(
        *job_args, fields=["gear_id=gear.id:int", "uploaded:timestamp"]
    )
    assert values(df, "commute", "gear_id", "uploaded") == [
        (True, 4, at("2023-03-01 09:00"))
    ]
    discover_jobs()["run_model_scripts"](*job_args)
    assert values(warehouse.model("gear").read(), "gear_id") == [4]


@pytest.mark.parametrize(
    "declared",
    [[], ["a:list"], ["a.b.c:int"], ["map.id:string"], ["a:int", "A:int"], ["old:int"]],
)
def test_rejects_invalid_field_declarations(declared):
    schema = widen_schema(ACTIVITY_SCHEMA, [ExtraField.parse("old:double")])
    with pytest.raises(ValueError):
        widen_schema(schema, [ExtraField.parse(field) for field in declared])


@pytest.mark.parametrize("by_month", [False, True])
def test_later_writes_preserve_backfilled_columns(spark, source, warehouse, by_month):
    land(
        source,
        activities=[activity("1"), activity("2", "2021-01-01")],
        api_pages=[page(1, body(1, commute=True))],
        staged_activities=[activity("3")],
        export_lines=[line(record("4")), line(record("5"), "2023-01-29")],
        activity_feed=[message("6", "2023-01-10 09:00")],
    )
    if by_month:
        warehouse.production.keep_by_month()
    for name in (
        "backfill_new_fields",
        "append_new_activities",
        "catch_up_missed_weeks",
        "stream_upsert_production",
        "upsert_staging_to_production",
        "repair_duplicate_ids",
    ):
        discover_jobs()[name](spark, source, warehouse.root)
    stored = values(warehouse.production.read(), "id", "commute")
    assert stored == list(zip_longest("123456", [True]))


@pytest.mark.parametrize(
    "tasks",
    [["weekly_batch_run"], ["stage_extracted_export", "upsert_staging_to_production"]],
)
def test_later_extraction_populates_backfilled_columns(spark, source, warehouse, tasks):
    pages = [
        page(1, body(2, average_watts=5)),
        page(2, body(1, commute=True)),
        page(3, body(None)),
    ]
    land(source, activities=[activity("1")], api_pages=pages)
    for name in ("backfill_new_fields", *tasks):
        discover_jobs()[name](spark, source, warehouse.root)
    assert values(warehouse.production.read(), "id", *NEW_COLUMNS) == [
        (None, *ALL_NULLS),
        ("1", True, None, None),
        ("2", None, 5.0, None),
    ]
    assert warehouse.production.roll_back(0).backfilled == {}
