"""Builders for synthetic input rows with defaults, and helpers to write them as source tables."""

import itertools
import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pacehouse.schema import INPUT_SCHEMAS, RECORD_SCHEMA

RUN_AT = datetime(2023, 3, 5)

_serial = itertools.count(1)


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def activity(id: str | None, start="2022-06-15 08:00", **overrides) -> dict:
    return {
        "id": id,
        "start_date": at(start),
        "type": "Run",
        "athlete_id": 1,
    } | overrides


def message(
    id: str | None, received: str, start="2023-01-10 08:00", **overrides
) -> dict:
    envelope = {"message_id": next(_serial), "received_at": at(received)}
    return envelope | activity(id, start, **overrides)


def body(id: int | None, start: str | None = "2023-03-01 08:00", **overrides) -> str:
    start_iso = start and f"{at(start).isoformat()}Z"
    return json.dumps([{"id": id, "type": "Run", "start_date": start_iso} | overrides])


def page(number: int, text: str | None, **overrides) -> dict:
    request = {
        "request_id": next(_serial),
        "athlete_id": 1,
        "run_at": RUN_AT,
        "fetched_at": RUN_AT,
    }
    return request | {"page": number, "body": text} | overrides


def record(id: str = "1", start: str = "2023-01-20 08:00:00", **fields: object) -> str:
    """Build a pipe-delimited export record. Fields are written as given, without quoting."""
    fields = {"id": id, "type": "Run", "start_date": start} | fields
    return "|".join(str(fields.get(name, "")) for name in RECORD_SCHEMA.names)


def line(text: str, export_date: str = "2023-01-22", athlete_id: int = 1) -> dict:
    metadata = {
        "line_id": next(_serial),
        "export_date": date.fromisoformat(export_date),
    }
    return metadata | {"athlete_id": athlete_id, "line": text}


def log_entry(last_updated: str | None, athlete_id: int = 1) -> dict:
    return {"athlete_id": athlete_id, "last_updated": at(last_updated)}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "activities"
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), INPUT_SCHEMAS[table])


def table_path(source: str | Path, table: str) -> Path:
    return Path(str(source).removeprefix("file:")) / f"{table}.parquet"


def land(source: str | Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table. Other missing input tables get an empty file."""
    for table in INPUT_SCHEMAS:
        table_dir = table_path(source, table)
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(
                arrow_table(table, tables.get(table, [])), table_dir / "_landing"
            )
            (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(source)
