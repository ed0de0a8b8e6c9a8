"""Tests that page flattening matches a reference implementation using Python's JSON parser."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pacehouse.quality.extraction_audits import profile_document_keys
from pacehouse.schema import DOUBLE, INT, RECORD_SCHEMA, DECIMAL_10_1, TEXT
from pacehouse.sources.documents import DOCUMENT_SCHEMA, flatten_pages
from tests.support.compare import values
from tests.support.rows import body, make_dataframe, page

# Synthetic JSON values of every type, including strings that resemble other types.
EDGE_CASE_VALUES = r"""
    null true false 0 -7 5.0 1e2 1.25 -1.25 12.35 0.04 2147483647 2147483648 -2147483649
    999999999.94 999999999.95 123456789012345678901234567890 1e999 [] [1] [1,2] [1.5,-2e1] [1,2,3]
    [1,null] ["1","2"] [[1,2],3] {} {"a":"b","a":1} "" "5" "1.5" "true" "null" "NaN" "Infinity"
    "[1,2]" "{}" "\"" "\\" "\\\"" "\u00e9\ud83c\udfc3\n" "Asia/Tokyo" "(a)[b)c(d" "2021-04-09"
    "2021-04-09T06:05:00Z" "2021-04-09T06:05:00" "2021-02-29T06:05:00Z" "2021-04-09T06:05:60Z"
    "2021-04-09T06:05:00.5Z" "2021-04-09T06:05:00Z\n" "2021-4-9T6:5:0Z" "0000-01-01T00:00:00Z"
""".split() + [
    '" 5"',
    r'"a\u0022 b\" c"',
    '"(GMT+09:00)  Asia/Tokyo "',
    "[ 1 , 2 ]",
    r'"[\n] x"',
]

# Synthetic response bodies, most of them deliberately malformed.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [\n] ",
    "[{}]",
    "[{}, 5]",
    "[5, {}]",
    "[null]",
    "[[]]",
    "{}",
    "null",
    '"[{}]"',
    '{"message": "Rate Limit Exceeded"}',
    "<html>",
    "[{}",
    "[{}]]",
    "[{}],",
    "[{},]",
    "[{}] x",
    "[{}][{}]",
    "[{}],[{}]",
    '[{}], "more": 1',
    '[{}], "end": "x"}',
    "[{'id': 1}]",
    "[{id: 1}]",
    '[{"id": 01}]',
    '[{"distance": NaN}]',
    '[{"name": "a\nb"}]',
    '[{"name": "\\x"}]',
    '[{}, {"name": "a\tb"}]',
    "\ufeff[{}]",
    "\f[{}]",
    "[{}] // note",
    '[{"ID": 1, " id": 2}]',
    '[{"\\u0069d": 1, "": 2}]',
    '[{"map": {"id": 1}}]',
    '[{"_mismatch": "x", "id": 1}]',
]


def parse_json_array(text: str | None) -> list | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def parse_document(text: str | None) -> dict | None:
    elements = parse_json_array(text)
    return elements[0] if elements and isinstance(elements[0], dict) else None


def convert(value: object, data_type):
    is_number = type(value) in (int, float) and math.isfinite(value)
    if data_type == TEXT and type(value) in (str, int):
        return str(value)
    if data_type == INT and type(value) is int and -(2**31) <= value < 2**31:
        return value
    if data_type == DOUBLE and is_number:
        return float(value)
    if data_type == DECIMAL_10_1 and is_number and abs(value) < 999_999_999.95:
        return Decimal(str(value)).quantize(Decimal("0.1"), ROUND_HALF_UP)
    return None


def parse_timestamp(value: object) -> datetime | None:
    try:
        timestamp = datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
    except (TypeError, ValueError):
        return None
    return timestamp if f"{timestamp.isoformat()}Z" == value else None


def flatten(text: str | None) -> dict:
    document = parse_document(text)
    if document is None:
        page_kind = "empty" if parse_json_array(text) == [] else "failed"
        return dict.fromkeys(RECORD_SCHEMA.names) | {"page_kind": page_kind}
    row = {
        field.name: convert(document.get(field.name), field.dataType)
        for field in RECORD_SCHEMA
    }
    zone = document.get("timezone")
    latlng = document.get("start_latlng")
    zone = (
        re.sub(r"(?s)[(\[].*?[)\]]", "", zone).lstrip(" ")
        if type(zone) is str
        else None
    )
    is_pair = type(latlng) is list and [type(x) in (int, float) for x in latlng] == [
        True,
        True,
    ]
    lat, lng = (convert(x, DOUBLE) for x in latlng) if is_pair else (None, None)
    start_date = parse_timestamp(document.get("start_date"))
    row |= {"start_date": start_date, "timezone": zone, "lat": lat, "lng": lng}
    return row | {"page_kind": "document"}


def make_pages_df(spark, bodies: list[str | None]):
    return make_dataframe(spark, [page(1, text) for text in bodies], "api_pages")


def assert_flatten_matches_reference(spark, bodies: list[str | None]) -> None:
    rows = (
        flatten_pages(make_pages_df(spark, bodies))
        .toArrow()
        .sort_by("request_id")
        .to_pylist()
    )
    for text, row in zip(bodies, rows, strict=True):
        expected = flatten(text)
        assert {name: row[name] for name in expected} == expected, repr(text)[:300]


def edge_case_bodies_for_key(key: str) -> list[str]:
    """Build bodies that set `key` to each edge-case value, with and without an earlier duplicate.

    Each body also contains other keys, which must not be affected by that value.
    """
    other_fields = '"name": "kept", "kudos_count": 4'
    return [
        f'[{{{other_fields}, {duplicate_field}"{key}": {value}, "max_speed": 2}}]'
        for value in EDGE_CASE_VALUES
        for duplicate_field in ("", f'"{key}": 3, ')
    ]


def test_flatten_matches_reference_for_every_key_and_value_type(spark):
    bodies = [
        text for key in DOCUMENT_SCHEMA.names for text in edge_case_bodies_for_key(key)
    ]
    assert_flatten_matches_reference(spark, bodies)


def test_document_requires_valid_array_starting_with_object(spark):
    assert_flatten_matches_reference(spark, EDGE_CASE_BODIES)


def test_flatten_matches_reference_for_fuzzed_bodies(spark):
    rng = random.Random(1)
    valid_body = body(
        7, name='a "b"\\', distance=1.5, start_latlng=[1, 2], map={"line": "x"}
    )
    bodies = [valid_body[:length] for length in range(len(valid_body))]
    for _ in range(3000):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'"\\[]{},: 1e-', ""]
            )
        bodies.append("".join(chars))
    assert_flatten_matches_reference(spark, bodies)


def test_large_bodies_are_not_truncated(spark):
    assert_flatten_matches_reference(
        spark, [body(1, map='\\"' * 10**6, name="é" * 10**6)]
    )


def test_documents_exceeding_parser_limits_are_not_dropped(spark):
    deeply_nested = '[{"a":' * 3000 + '"]"' + "}]" * 3000
    long_key = 'k\\"' * 40_000
    oversized_fields = [
        ("map", deeply_nested),
        ("type", deeply_nested),
        ("upload", "9" * 5000),
        ("distance", "0." + "9" * 5000),
        (long_key, f'{{"{long_key}": "{long_key}"}}'),
    ]
    valid = [
        f'[{{"id": 1, "{key}" : {value}, "name": "kept"}}]'
        for key, value in oversized_fields
    ]
    malformed = [text.replace("[", "[[", 1) for text in valid] + [
        f'[{{"{long_key}\\x": 1}}]'
    ]
    pages_df = make_pages_df(spark, valid + malformed)
    rows = [
        row[1:]
        for row in values(flatten_pages(pages_df), "request_id", "id", "name", "type")
    ]
    assert rows == [("1", "kept", None)] * len(valid) + [(None, None, None)] * len(
        malformed
    )
    assert values(profile_document_keys(pages_df), "key_name", "value_kind") == [
        ("distance", "number"),
        ("id", "number"),
        ('k"' * 40_000, "object"),
        ("map", "array"),
        ("name", "string"),
        ("type", "array"),
        ("upload", "number"),
    ]


def test_elevation_is_rounded_from_full_precision(spark):
    cases = {
        "0.04999999999999999999": "0.0",
        "-7.2499999999999999999": "-7.2",
        "0.05": "0.1",
    }
    bodies = [
        f'[{{"total_elevation_gain": {raw}, "id": {id}}}]'
        for id in (1, [])
        for raw in cases
    ]
    actual = values(
        flatten_pages(make_pages_df(spark, bodies)),
        "request_id",
        "total_elevation_gain",
    )
    assert [str(elevation) for _, elevation in actual] == list(cases.values()) * 2


def test_key_profile_counts_last_value_of_each_key_by_type(spark):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    bodies = EDGE_CASE_BODIES + edge_case_bodies_for_key("id")
    expected = Counter(
        (key, json_types.get(type(value), "number"))
        for text in bodies
        for key, value in (parse_document(text) or {}).items()
    )
    profile_df = profile_document_keys(make_pages_df(spark, bodies))
    counts = values(profile_df, "key_name", "value_kind", "document_count")
    assert counts == sorted((*entry, count) for entry, count in expected.items())
