"""End-to-end CLI tests, from raw file ingestion to report output."""

from datetime import datetime
from pathlib import Path

import pytest

from pacehouse import cli
from tests.support.compare import values
from tests.support.rows import activity, body, land, record


@pytest.fixture
def pacehouse(spark, source, root, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        ["--source", source, "--warehouse", root, *map(str, args)]
    )


def write(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_ingests_stages_loads_and_rolls_back_export_file(
    pacehouse, warehouse, tmp_path, capsys
):
    land(warehouse.source)
    names = ["Father’s day", '"two\r\nlines|"', '5" of rain', '"never closed']
    records = [
        record(str(id), name=name, distance=16090) for id, name in enumerate(names)
    ]
    write(
        tmp_path / "lake/athlete_id=7/2023_01_22_export_file.csv",
        "\r\n".join(records) + "\r\n",
    )

    assert pacehouse("land", "export_lines", tmp_path / "lake") == 0
    assert pacehouse("run", "load_export_to_staging", "--run-date", "2023-01-22") == 0
    assert pacehouse("run", "upsert_staging_to_production") == 0
    loaded = values(warehouse.activities(), "athlete_id", "name")
    assert loaded == [(7, '5" of rain'), (7, "Father’s day"), (7, "two\r\nlines|")]
    assert values(warehouse.quarantine("records").read(), "line") == records[-1:]

    assert pacehouse("run", "yearly_statistics", "--output", tmp_path / "report") == 0
    assert values(
        warehouse.spark.read.parquet(str(tmp_path / "report")), "total_miles_ran"
    ) == [30]

    capsys.readouterr()
    assert pacehouse("roll-back", 0) == pacehouse("versions") == 0
    assert (
        capsys.readouterr().out.split()
        == "0 initial 1 load 2023-01-22 2 rollback".split()
    )
    assert pacehouse("show", "production", "--version", 1) == 0
    assert "Father’s day" in capsys.readouterr().out
    assert pacehouse("superseded", "--keep", 1) == 0
    assert set(warehouse.production.version(1).folders) <= set(
        capsys.readouterr().out.split()
    )


def test_ingests_and_extracts_api_page_files(pacehouse, warehouse, tmp_path):
    land(warehouse.source)
    run_dir = tmp_path / "pages/athlete_id=7/run_at=20230305T000005"
    mtime = write(run_dir / "page=1.json", "<html>").stat().st_mtime
    write(run_dir / "page=1-retry.json", body(5).replace(",", ",\n"))
    assert pacehouse("land", "api_pages", tmp_path / "pages") == 0
    pages = values(warehouse.input("api_pages"), "athlete_id", "run_at", "page")
    assert pages == [(7, datetime(2023, 3, 5, 0, 0, 5), 1)] * 2
    first_fetch = values(warehouse.input("api_pages"), "fetched_at")[0]
    assert (first_fetch - datetime(1970, 1, 1)).total_seconds() == pytest.approx(
        mtime, abs=1
    )

    assert pacehouse("run", "extract_new_activities") == 0
    assert values(warehouse.exports.read(), "id", "athlete_id") == [("5", 7)]


def test_exits_nonzero_only_on_halt_or_locked_warehouse(pacehouse, warehouse, tmp_path):
    count_script = write(
        tmp_path / "rows.sql", "SELECT count(*) FROM staged_activities;"
    )
    zero_script = write(tmp_path / "zero.sql", "SELECT 0;")
    rule = {"check_name": "gate", "script_1": "SELECT 1", "script_2": "SELECT 0"}
    land(
        warehouse.source,
        validation_checks=[rule | {"comp_operator": "less", "severity": "halt"}],
    )
    assert pacehouse("check", count_script, zero_script, "equals", "halt") == 0
    assert pacehouse("check", count_script, zero_script, "greater", "warn") == 0
    assert pacehouse("check", count_script, zero_script, "greater", "halt") == 1
    assert pacehouse("check-all") == 1
    with warehouse.lease():
        assert pacehouse("roll-back", 0) == 1
        assert pacehouse("unlock") == pacehouse("roll-back", 0) == 0


def test_model_can_read_stored_models(pacehouse, warehouse, tmp_path):
    land(warehouse.source, activities=[activity("1"), activity("2")])
    assert (
        pacehouse(
            "model", "ids", write(tmp_path / "ids.sql", "SELECT id FROM activities")
        )
        == 0
    )
    script = write(tmp_path / "last.sql", "SELECT max(id) AS id FROM ids")
    assert pacehouse("model", "last", script, "--reads", "ids") == 0
    assert values(warehouse.model("last").read(), "id") == ["2"]
