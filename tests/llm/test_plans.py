"""Tests for physical query plans, scratch table cleanup and hash sampling."""

import re
from pathlib import Path

import pytest

from pacehouse.llm import queries, scratch
from pacehouse.llm.tables import sample_by_hash
from tests.support.compare import values


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.exact_copy_groups, queries.document_licenses],
)
def test_plans_avoid_python_execution_and_cross_joins(
    spark, data_dir, monkeypatch, capsys, query
):
    original_write = scratch._written_to

    def explain_and_write(directory, df):
        df.explain()
        return original_write(directory, df)

    monkeypatch.setattr(scratch, "_written_to", explain_and_write)
    query(spark, data_dir / "sf0.001").explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.scratch() as materialize:
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ZeroDivisionError
    assert not path.exists()


@pytest.mark.parametrize("rows", [0, 30, 50_000])
def test_sample_selects_rows_with_smallest_hashes(spark, rows):
    df = spark.range(rows)
    ids_in_hash_order = [
        id for _, id in values(df.selectExpr("xxhash64(id) AS lot", "id"), "lot", "id")
    ]
    assert values(sample_by_hash(df, 50, "id"), "id") == sorted(ids_in_hash_order[:50])
