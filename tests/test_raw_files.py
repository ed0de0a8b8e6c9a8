"""Test that reading export files in splits yields the same records as a sequential read."""

import random
import re

from pacehouse.sources.raw_files import read_export_files
from tests.support.compare import values
from tests.support.settings import settings

FIELD = r'(?:"(?:[^"]++|"")*+"(?=\||\r?\n)|(?:[^|\r\n]++|\r(?!\n))*+)'
RECORD = re.compile(rf"({FIELD}(?:\|{FIELD})*+)\r?\n")


def test_record_boundaries_are_preserved_across_file_splits(spark, tmp_path):
    # Synthetic files made mostly of the characters that determine record boundaries.
    rng = random.Random(1)
    tokens = ['"', '"', '|"', '"|', "|", "\n", "\n", "\r\n", "\r", "é"]
    texts = [
        "".join(rng.choices(tokens, k=length)) + "\n"
        for length in (0, 5, 50, 4000, 8000)
    ]
    for athlete_id, text in enumerate(texts):
        (partition_dir := tmp_path / f"athlete_id={athlete_id}").mkdir()
        (partition_dir / "2023_01_22_export_file.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        records = values(
            read_export_files(spark, str(tmp_path)), "athlete_id", "line_id", "line"
        )

    expected = [
        (athlete_id, line)
        for athlete_id, text in enumerate(texts)
        for line in RECORD.findall(text)
    ]
    assert [(athlete_id, line) for athlete_id, _, line in records] == expected
    assert sum("\n" in line for _, line in expected) > 100
    assert len({line_id for _, line_id, _ in records}) == len(records)
