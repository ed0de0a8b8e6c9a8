"""Test that table versions are atomic and immutable, and that batch writes are idempotent."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest

from pacehouse.files import Folder, CommitLog
from pacehouse.operators.reuse import materialized_briefly
from pacehouse.warehouse import Batch, PublishConflict, Warehouse, WarehouseBusy
from tests.support.compare import values
from tests.support.rows import activity, make_dataframe, land


def test_initial_tables_are_read_in_place_and_never_changed(spark, warehouse, source):
    land(source, activities=[activity("1")])
    files = warehouse.activities().inputFiles()
    assert not Folder(spark, warehouse.root).exists("tables")

    warehouse.production.load(make_dataframe(spark, [activity("1", kudos_count=9)]))
    assert values(warehouse.activities(), "kudos_count") == [9]
    assert warehouse.production.read(0).inputFiles() == files
    assert values(warehouse.input("activities"), "kudos_count") == [None]


def test_warehouse_initializes_from_first_existing_source(spark, root, tmp_path):
    Warehouse(spark, tmp_path / "mistyped", root)
    Warehouse(spark, land(tmp_path / "first", activities=[activity("1")]), root)
    reopened = Warehouse(
        spark, land(tmp_path / "later", activities=[activity("2")]), root
    )
    assert values(reopened.activities(), "id") == ["1"]


def test_default_warehouse_root_is_under_checkpoint_dir(spark, source):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse(spark, source).root


def test_unpublished_files_are_never_read_and_stale_drafts_are_rejected(
    spark, warehouse, source
):
    land(source, activities=[activity("1")])
    stale_draft = warehouse.production.prepare_load(
        make_dataframe(spark, [activity("2")])
    )
    assert values(warehouse.activities(), "id") == ["1"]

    Warehouse(spark, source, warehouse.root).production.load(
        make_dataframe(spark, [activity("3")])
    )
    with pytest.raises(PublishConflict):
        warehouse.production.publish(stale_draft)
    assert values(warehouse.activities(), "id") == ["1", "3"]


def test_empty_load_does_not_rewrite_files(spark, warehouse, source):
    land(source, activities=[activity("1")])
    warehouse.production.load(make_dataframe(spark, []), Batch("empty"))
    before, after = warehouse.production.history()
    assert after.folders == before.folders and after.has_applied(Batch("empty"))


def test_batch_append_is_idempotent(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
    assert values(table.read(), "id") == [0, 1]


def test_append_retries_after_publish_conflict(spark, warehouse, monkeypatch):
    table, concurrent_writer = (
        warehouse.table("numbers").create(spark.range(0).schema) for _ in range(2)
    )

    def publish_after_concurrent_append(draft):
        monkeypatch.undo()
        concurrent_writer.append(spark.range(1, 2))
        return table.publish(draft)

    monkeypatch.setattr(table, "publish", publish_after_concurrent_append)
    table.append(spark.range(1))
    assert values(table.read(), "id") == [0, 1]


def test_rollback_preserves_history_and_marks_batch_unapplied(spark, warehouse):
    table = (
        warehouse.table("numbers")
        .replace(spark.range(1))
        .replace(spark.range(2), Batch("b"))
    )
    table.roll_back(0)
    assert [table.read(version).count() for version in range(3)] == [1, 2, 1]
    assert not table.has_applied(Batch("b"))
    with pytest.raises(LookupError):
        table.read(3)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.table("missing").read()


@pytest.mark.parametrize("by_month", [False, True])
def test_latest_overlay_takes_precedence_across_compaction(
    spark, warehouse, source, monkeypatch, by_month
):
    monkeypatch.setattr("pacehouse.warehouse.production.MAX_PIECES", 3)
    land(
        source,
        activities=[activity("1"), activity("1"), activity(None), activity("2", None)],
    )
    production = warehouse.production
    if by_month:
        production.keep_by_month()
    for month in range(1, 5):
        production.put(
            make_dataframe(
                spark, [activity("1", f"2023-0{month}-01", kudos_count=month)]
            )
        )
        rows = values(production.read(), "id", "kudos_count")
        assert rows == [(None, None), ("1", month), ("2", None)]
    assert "compact" in [version.operation for version in production.history()]


def test_exactly_one_concurrent_commit_succeeds_per_version(spark, root):
    commit_log = CommitLog(spark, root)
    with ThreadPoolExecutor(8) as pool:
        for version in range(60):
            claim_results = list(pool.map(partial(commit_log.claim, version), range(8)))
            assert claim_results.count(True) == 1
            assert commit_log.read(version) == claim_results.index(True)
    assert commit_log.last_number() == 59


def test_only_one_attempt_holds_the_lease(warehouse):
    with warehouse.lease(), pytest.raises(WarehouseBusy), warehouse.lease():
        pass
    with warehouse.lease():
        pass


@pytest.mark.parametrize(
    "term", [timedelta(0), timedelta(hours=1)], ids=["run out", "revoked"]
)
def test_lost_lease_cannot_be_renewed(warehouse, term):
    with warehouse.lease(term) as first_lease:
        if term:
            warehouse.lease().revoke()
        with warehouse.lease(), pytest.raises(WarehouseBusy):
            first_lease.renew()


def test_superseded_folders_exclude_sources_and_referenced_folders(
    spark, warehouse, source
):
    land(source, activities=[activity("1")])
    production = warehouse.production
    for _ in range(3):
        production.load(make_dataframe(spark, [activity("2")]))
    warehouse.table("snapshot").create_from(production.version(2))
    assert warehouse.superseded_folders(keep=1) == sorted(production.version(1).folders)


def test_model_name_does_not_allow_path_traversal(warehouse):
    assert (
        warehouse.model("../../x").path.rpartition("/")[0] == f"{warehouse.root}/tables"
    )


def test_temporary_materialized_files_are_removed_on_exit(spark):
    with materialized_briefly(spark.range(3)) as df:
        file = Folder(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
