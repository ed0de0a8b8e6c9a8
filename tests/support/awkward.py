"""Synthetic edge-case tables: nulls, duplicates, ties, boundary values and a hot athlete key.

Values are sampled from small pools so that IDs, timestamps and grid cells often collide.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pacehouse.schema import RECORD_SCHEMA
from tests.support.rows import RUN_AT, line, log_entry, page

NAMES = [
    "Morning Run",
    "morning RUN run",
    "",
    " padded ",
    "a|b",
    'the "long" one',
    '"quoted"',
    "NULL",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "tab\there",
    "Łódź 10k",
    "ΟΔΟΣ",
    "İzmir",
    "🏃 5k",
]
DAYS = [
    datetime(2015, 12, 31),
    datetime(2016, 1, 1),
    datetime(2020, 2, 29),
    datetime(2021, 12, 26),
    datetime(2022, 1, 1),
    datetime(2022, 3, 27),
    datetime(2022, 9, 30),
    datetime(2022, 12, 25),
]
COORDINATES = [
    (50.0, 8.0),
    (50.01, 8.02),
    (50.03, 8.0),
    (-0.001, -0.001),
    (0.001, 0.001),
    (0.0, 5.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (-33.9, 151.2),
    (0.0, 0.0),
    (91.0, 0.5),
    (None, 8.0),
    (None, None),
]
TIME_ZONES = [
    "Europe/Berlin",
    "Asia/Kathmandu",
    "UTC",
    "EST",
    "europe/berlin",
    " UTC",
    "+01:00",
    "PST",
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "{}",
    '[{"id": 1',
    "<html>",
    "[1]",
    '[{"id": 2}] x',
]
MALFORMED_LINES = [
    "",
    "|",
    '1|"open',
    '1|"a"b',
    "|".join(RECORD_SCHEMA.names),
    "1||x" + "|" * 21,
]
EXPORT_DAYS = ["2023-01-22", "2023-01-29", "2023-02-05"]


class _RowGenerator(random.Random):
    def maybe(self, pool):
        return None if self.random() < 0.12 else self.choice(pool)

    def athlete(self) -> int:
        return self.choice(
            [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, self.randint(8, 30), 2**53 + 1]
        )

    def moment(self) -> datetime:
        days = self.choice([0, 0, 1, 2, 7, 8, 14, 21, 28, 29])
        minutes = self.choice([0, 0, 10, 15, 30, 60, 90, 1439])
        return self.choice(DAYS) + timedelta(days=days, minutes=minutes)

    def activity(self, ids: range) -> dict:
        lat, lng = self.choice(COORDINATES)
        return {
            "id": self.maybe([str(self.choice(ids))] * 9 + ["7"]),
            "name": self.maybe(NAMES),
            "distance": self.maybe([0.0, -5.0, 804.5, 1609.0, 5000.25, 21097.5]),
            "moving_time": self.maybe([0.0, 900.0, 1800.0, 5400.0]),
            "elapsed_time": self.maybe(
                [0.0, 0.5, 600.0, 900.0, 1801.0, 90000.0, 700000.0]
            ),
            "total_elevation_gain": self.maybe(
                [Decimal("0.5"), Decimal("-2.5"), Decimal("120.0")]
            ),
            "type": self.maybe(["Run"] * 7 + ["Ride", "run", "Run ", ""]),
            "workout_type": self.maybe(["0", "1", "2", "3", "10", "", None]),
            "location_country": self.maybe(
                ["Éire", "ÉIRE ", " éire", "", " ", "\tPeru", "Peru"]
            ),
            "achievement_count": self.maybe([3]),
            "kudos_count": self.maybe([0, 0, 1, 2, 5, 8, 40]),
            "comment_count": self.maybe([0, 1, 2**31 - 1]),
            "athlete_count": self.maybe([1, 2, 2, 3]),
            "average_speed": self.maybe([0.0, 2.5, 3.25, 900.0]),
            "max_speed": self.maybe([0.0, 3.0, 5.0]),
            "average_cadence": None,
            "average_temp": self.maybe([-3.0, 1e-7, 20.0]),
            "average_heartrate": self.maybe([120.5, 190.0]),
            "max_heartrate": self.maybe([150.0, 190.0]),
            "suffer_score": self.maybe([0.1]),
            "start_date": self.maybe([self.moment()]),
            "timezone": self.maybe(TIME_ZONES),
            "lat": lat,
            "lng": lng,
            "athlete_id": self.athlete(),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12
        self.shuffle(rows)
        return rows

    def message(self, message_id: int) -> dict:
        row = self.activity(range(560, 640))
        hours = self.choice([0, 0, 6, 7, 24, 30, 168, 200])
        received_at = self.choice([row["start_date"] or RUN_AT, DAYS[-1]]) + timedelta(
            hours=hours
        )
        return row | {"message_id": message_id, "received_at": received_at}

    def page(self) -> dict:
        row = self.activity(range(500, 900))
        document = {
            name: row[name] for name in RECORD_SCHEMA.names[:20] if self.random() < 0.95
        } | {
            "start_date": row["start_date"] and f"{row['start_date'].isoformat()}Z",
            "timezone": f"(GMT+01:00) {row['timezone']}",
            "start_latlng": [row["lat"], row["lng"]],
        }
        text = json.dumps([document], default=float, indent=self.choice([None, 1]))
        return page(
            self.randint(1, 9),
            self.choice(MALFORMED_BODIES) if self.random() < 0.15 else text,
            athlete_id=row["athlete_id"],
            run_at=RUN_AT - timedelta(hours=self.choice([0, 0, 1, 2, 3, 30])),
            fetched_at=RUN_AT
            + timedelta(seconds=self.choice([0, 0, 0, 0, 299, 300, 900, 1501])),
        )

    def line(self) -> dict:
        row = self.activity(range(520, 700))
        text = "|".join(_format_field(row[name]) for name in RECORD_SCHEMA.names)
        text = self.choice(MALFORMED_LINES) if self.random() < 0.1 else text
        return line(text, self.choice(EXPORT_DAYS), row["athlete_id"])


def _format_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set('|"\r\n') else text


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input data table, keyed by table name."""
    rng = _RowGenerator(seed)
    malformed_export = [line("", "2023-02-12")]
    return {
        "activities": rng.with_repeats([rng.activity(range(600)) for _ in range(700)]),
        "staged_activities": rng.with_repeats(
            [rng.activity(range(700)) for _ in range(120)]
        ),
        "activity_feed": rng.with_repeats(
            [rng.message(message_id) for message_id in range(400)]
        ),
        "api_pages": [rng.page() for _ in range(500)],
        "export_lines": [rng.line() for _ in range(300)] + malformed_export,
        "last_extracted": rng.with_repeats(
            [log_entry(rng.maybe(DAYS[:5]), rng.athlete()) for _ in range(30)]
        ),
    }
