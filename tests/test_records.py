"""Test export record parsing against a character-by-character reference parser."""

import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pacehouse.schema import DOUBLE, INT, RECORD_SCHEMA, TEXT, UTC_TIMESTAMP
from pacehouse.sources.records import good_records, parse_records, get_rejected_records
from tests.support.compare import values
from tests.support.rows import make_dataframe, line, record

# Synthetic field values, most of them deliberately malformed.
EDGE_CASE_FIELDS = """
    0 -0 007 -5 +5 5. .5 1.25 -1.25 0.04 0.05 1e2 1E+2 1e-2 1e 1e999 1e-999 0e999 1e-999999999
    2147483647 2147483648 -2147483648 -2147483649 999999999.94 999999999.95 NaN Infinity 1d 0x10
    1,5 ٣ NULL null \\ \\" # #1 - "12" "" "\""\" "a""b" "a|b" "a"b "open a"b a""b ' \ufeff1 \uffff
    2023-01-20 2023-01-20T08:00:00 0.04999999999999999999999
""".split() + [
    "",
    " ",
    " 5",
    "5 ",
    "\t",
    "\x00",
    "a\rb",
    '"two\nlines"',
    '"cr\r\nlf"',
    "5\n",
    '"a" ',
    "2024-02-29 00:00:00",
    "2023-02-29 00:00:00",
    "2023-04-31 00:00:00",
    "2023-01-20 24:00:00",
    "2023-01-20 08:00:60",
    "2023-01-20 08:00:00.5",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2023-03-12 02:30:00",
    '"2023-01-20 08:00:00"',
    "9" * 400,
]


def split_fields(text: str) -> list[str] | None:
    fields, state = [[]], "start"
    for char in text:
        if char == "|" and state != "quoted":
            fields.append([])
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1].append(char)
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else ["".join(chars) for chars in fields]


def convert(text: str, data_type):
    if text == "" or data_type == TEXT:
        return text or None
    if data_type == UTC_TIMESTAMP:
        if str(timestamp := datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text:
            return timestamp
    elif data_type == INT:
        if re.fullmatch(r"-?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
            return int(text)
    elif re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
        if data_type == DOUBLE and math.isfinite(float(text)):
            return float(text)
        if data_type != DOUBLE and abs(Decimal(text)) < Decimal("999999999.95"):
            return Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP)
    raise ValueError(text)


def reference_parse(text: str) -> dict:
    error_info = {"reason": None, "bad_column": None, "bad_text": None}
    fields = split_fields(text)
    if text == "" or fields is None or len(fields) != len(RECORD_SCHEMA):
        reason = "blank" if text == "" else "field_count" if fields else "quoting"
        return error_info | {"reason": reason}
    row = {}
    for field, column in zip(fields, RECORD_SCHEMA, strict=True):
        try:
            row[column.name] = convert(field, column.dataType)
        except ValueError:
            return {"reason": "bad_value", "bad_column": column.name, "bad_text": field}
    return error_info | row


def assert_parse_matches_reference(spark, raw_lines: list[str]) -> None:
    parsed_df = parse_records(
        make_dataframe(spark, [line(text) for text in raw_lines], "export_lines")
    )
    for text, row in zip(
        raw_lines, parsed_df.toArrow().sort_by("line_id").to_pylist(), strict=True
    ):
        expected = reference_parse(text)
        assert {name: row[name] for name in expected} == expected, repr(text[:200])


def test_edge_case_fields_match_reference_in_every_column(spark):
    raw_lines = [
        record(**{name: field})
        for name in RECORD_SCHEMA.names
        for field in EDGE_CASE_FIELDS
    ]
    assert_parse_matches_reference(spark, raw_lines)


def test_fuzzed_records_match_reference(spark):
    rng = random.Random(1)
    raw_lines = ["", "|" * 23, "|" * 24, '"', "|".join(RECORD_SCHEMA.names)]
    for _ in range(3000):
        chars = list(
            record(name=rng.choice(["Run", '"a|""b"']), distance=1.5, kudos_count=3)
        )
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ['"', '""', "|", "", "9", "-", "\n"]
            )
        raw_lines.append("".join(chars))
    assert_parse_matches_reference(spark, raw_lines)


@pytest.mark.parametrize(
    "name", ["x" * 2_000_000, '"' + 'a|""' * 500_000 + '"'], ids=len
)
def test_very_long_names_are_not_truncated(spark, name):
    assert_parse_matches_reference(spark, [record(name=name)])


def test_every_line_is_valid_or_rejected_with_raw_text(spark):
    raw_lines = [record("1"), record("1"), "torn|", record("2", kudos_count="many")]
    parsed_df = parse_records(
        make_dataframe(spark, [line(text) for text in raw_lines], "export_lines")
    )
    assert values(good_records(parsed_df), "id") == ["1", "1"]
    assert values(get_rejected_records(parsed_df), "line") == sorted(raw_lines[2:])
