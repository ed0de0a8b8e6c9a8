"""Synthetic tables skewed toward a single athlete, activity, extraction run and start location."""

import random
from datetime import datetime, timedelta

from pacehouse.operators.ordered import TARGET_BLOCK_ROWS
from tests.support.awkward import edge_case_tables
from tests.support.rows import activity, body, log_entry, message, page

HOT_ROWS = 3 * TARGET_BLOCK_ROWS


def skewed_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with enough extra rows to split hot keys into multiple blocks."""
    rng, tables = random.Random(1), edge_case_tables()

    def sample_time(days: int) -> datetime:
        return datetime(2022, 6, 1) + timedelta(minutes=10 * rng.randrange(days * 144))

    for i in range(HOT_ROWS):
        kudos = rng.randint(0, 9)
        elapsed = rng.choices(
            [1.0, 600.0, 601.0, 2500.0, 250_000.0], [500, 200, 200, 99, 1]
        )[0]
        activity_row = activity(
            f"h{i}", sample_time(90), elapsed_time=elapsed, kudos_count=kudos
        )
        hot_rows = {
            "activities": activity_row,
            "activity_feed": message(
                "hot", sample_time(3), name=rng.choice("aaab"), kudos_count=kudos
            ),
            "api_pages": page(rng.randint(1, 20_000), body(i, sample_time(900))),
            "last_extracted": log_entry(sample_time(900)),
        }
        for table, row in hot_rows.items():
            tables[table].append(row)
    for day, size in enumerate([300, 80, 40, 40, 5, 5, 3], start=1):
        base_row = activity(
            None, f"2022-05-0{day}", lat=10.0, lng=10.0, athlete_count=size
        )
        tables["activities"] += [
            base_row | {"athlete_id": n} for n in rng.sample(range(500), size)
        ]
    return tables
