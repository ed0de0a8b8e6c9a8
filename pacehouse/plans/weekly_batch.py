"""The weekly job: extract, export, log, stage, validate, load and summarise.

Steps are idempotent: each commits under the batch name and is skipped if that commit already
exists. To resume after any failure, rerun the job.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from pacehouse.functions.measures import has_id, sum_or_zero
from pacehouse.learning.weekly_models import retrain_on_latest
from pacehouse.plans.backfill import prepare_staged_rows
from pacehouse.plans.consumers import has_consumers, refresh_consumers
from pacehouse.plans.extraction import (
    advance_watermarks,
    export_runs,
    list_extracted_batches,
    flatten_batch,
    get_new_runs,
    get_unextracted_pages,
)
from pacehouse.plans.staging import stage, list_pending_parts
from pacehouse.plans.summaries import rebuild_monthly_summary
from pacehouse.plans.watermarks import (
    get_current_watermarks,
    coalesce_watermark,
    seed_watermarks,
)
from pacehouse.quality.history import get_production_weekly_rollup
from pacehouse.quality.script_checks import (
    ScriptCheck,
    load_configured_checks,
    run_checks,
)
from pacehouse.quality.standing_checks import build_standard_checks
from pacehouse.quality.verdicts import report_check_results, record_checks
from pacehouse.reports.dashboard import refresh_dashboard
from pacehouse.reports.running import monthly_summary
from pacehouse.schema import ACTIVITY_SCHEMA, WATERMARK_LOG_SCHEMA
from pacehouse.warehouse import Batch, Warehouse
from pacehouse.warehouse.exports import ExportPart

logger = logging.getLogger(__name__)


class Step(Enum):
    """The steps of the job, in execution order."""

    EXPORTED = "exported"
    LOGGED = "logged"
    STAGED = "staged"
    VALIDATED = "validated"
    LOAD_WRITTEN = "load written"
    LOAD_PUBLISHED = "load published"
    SUMMARISED = "summarised"


class JobStopped(RuntimeError):
    """Raised when the job reaches its ``stop_at`` step. The job can be resumed."""


class WeeklyJob:
    """A single attempt of the weekly job.

    Standard checks named in ``halt_on`` and ``extra_checks`` with severity halt raise `CheckHalted`
    on failure, before production is modified; other checks only warn. ``post_load_hooks`` run after
    a batch is published, and are rerun if the job fails before they all complete. ``stop_at`` stops
    the attempt at the given step, to test recovery.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        halt_on: Collection[str] = (),
        extra_checks: Sequence[ScriptCheck] = (),
        post_load_hooks: Sequence[Callable[[Warehouse], object]] = (),
        stop_at: Step | None = None,
    ):
        self.warehouse = warehouse
        self.halt_on = halt_on
        self.extra_checks = extra_checks
        self.afterwards = post_load_hooks
        self.stop_at = stop_at
        self._lease = warehouse.lease()
        self._finished = warehouse.finished_batches

    def run(self, pages: DataFrame) -> bool:
        """Load the runs in ``pages`` that are not yet in a batch. Return False if there is no work.

        Incomplete batches are resumed first, since their watermarks may already have advanced.
        Raises `WarehouseBusy` while another attempt is active.
        """
        with self._lease:
            incomplete_batches = self._left_halfway()
            for incomplete_batch in incomplete_batches:
                self._finish(incomplete_batch, pages)
            if batch := self._export(get_unextracted_pages(self.warehouse, pages)):
                self._finish(batch, pages)
        return bool(incomplete_batches or batch)

    def discard_unfinished(self) -> list[Batch]:
        """Discard incomplete batches so that a halted batch does not block later runs.

        Their exports remain in the data lake.
        """
        with self._lease:
            batches = self._left_halfway()
            for batch in batches:
                self._drop_staging(batch)
                self._close(batch, "discard")
        return batches

    def _left_halfway(self) -> list[Batch]:
        extracted_batches = list_extracted_batches(self.warehouse)
        return [
            batch
            for batch in extracted_batches
            if not self._finished.has_applied(batch)
        ]

    def _export(self, pages: DataFrame) -> Batch | None:
        if pages.isEmpty():
            return None
        flattened = flatten_batch(pages)
        new_runs = get_new_runs(self.warehouse, flattened)
        if new_runs.isEmpty():
            return None
        export_runs(self.warehouse, flattened, new_runs)
        self._reached(flattened.batch, Step.EXPORTED)
        return flattened.batch

    def _finish(self, batch: Batch, pages: DataFrame) -> None:
        """Run the post-export steps from stored state. Only column backfills need ``pages``."""
        warehouse = self.warehouse
        if not warehouse.watermark_log.has_applied(batch):
            advance_watermarks(warehouse, batch)
            self._reached(batch, Step.LOGGED)
        # Separate tasks may already have loaded some or all of the batch's dates.
        if parts := [
            part for part in list_pending_parts(warehouse) if part.writer == batch
        ]:
            self._stage(batch, parts)
            self._validate(batch)
            self._load(batch, pages)
        self._drop_staging(batch)
        rebuild_monthly_summary(warehouse)
        if has_consumers(warehouse):
            refresh_consumers(warehouse)
        for hook in self.afterwards:
            self._lease.renew()
            hook(warehouse)
        self._close(batch, "finish")
        self._reached(batch, Step.SUMMARISED)

    def _stage(self, batch: Batch, parts: Sequence[ExportPart]) -> None:
        if self.warehouse.staged_batch().name != batch.name:
            stage(self.warehouse, self.warehouse.exports.read_parts(parts), batch)
            self._reached(batch, Step.STAGED)

    def _validate(self, batch: Batch) -> None:
        """Validate the batch. Warn-only checks are recorded once; blocking checks always rerun."""
        warehouse = self.warehouse
        if self.extra_checks:
            report_check_results(run_checks(warehouse, self.extra_checks))
        if self.halt_on or not warehouse.check_results.has_applied(batch):
            production = warehouse.activities()
            staged = warehouse.staged()
            rollup = get_production_weekly_rollup(warehouse)
            checks = build_standard_checks(
                production, staged, batch.name, self.halt_on, rollup
            )
            report_check_results(
                record_checks(warehouse, checks, warehouse.check_results.again(batch))
            )
            self._reached(batch, Step.VALIDATED)

    def _load(self, batch: Batch, pages: DataFrame) -> None:
        staged = prepare_staged_rows(self.warehouse, pages)
        attempt = self.warehouse.staged_batch()
        pending_commit = self.warehouse.production.prepare_load(staged, attempt)
        self._reached(batch, Step.LOAD_WRITTEN)
        self.warehouse.production.publish(pending_commit)
        self._reached(batch, Step.LOAD_PUBLISHED)

    def _drop_staging(self, batch: Batch) -> None:
        if self.warehouse.staged_batch().name == batch.name:
            self.warehouse.staging.drop()

    def _close(self, batch: Batch, operation: str) -> None:
        if not self._finished.has_applied(batch):
            self._finished.publish(
                self._finished.latest().followed_by(operation, batch)
            )

    def _reached(self, batch: Batch, step: Step) -> None:
        logger.info("%s: %s", batch.name, step.value)
        if step is self.stop_at:
            raise JobStopped(step.value)
        self._lease.renew()


def initialize_warehouse(warehouse: Warehouse, athletes: DataFrame) -> None:
    """Create any missing tables as empty tables, and seed watermarks for new athletes."""
    production = warehouse.production.create(ACTIVITY_SCHEMA, keys=["id"])
    warehouse.monthly_summary.create(monthly_summary(production.read()).schema)
    seed_watermarks(warehouse.watermark_log.create(WATERMARK_LOG_SCHEMA), athletes)


def summarize_warehouse_state(warehouse: Warehouse) -> DataFrame:
    """Return per-athlete statistics for production and the watermark log."""
    production_stats = (
        warehouse.activities()
        .groupBy("athlete_id")
        .agg(
            count("*").alias("production_rows"),
            count_if(~has_id()).alias("null_id_rows"),
            sum_or_zero("kudos_count").alias("total_kudos"),
        )
    )
    log_stats = (
        warehouse.watermark_log.read()
        .groupBy("athlete_id")
        .agg(count("*").alias("log_rows"), F.max("last_updated").alias("watermark"))
    )
    summary = production_stats.join(log_stats, "athlete_id", "full").fillna(0)
    return summary.withColumn("watermark", coalesce_watermark("watermark"))


def weekly_batch_run(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    halt_on: Collection[str] = (),
    with_configured_checks: bool = False,
    with_dashboard: bool = False,
    with_retraining: bool = False,
) -> DataFrame:
    """Run the weekly job end to end, and return the rebuilt monthly summary table.

    By default only the standard checks run, and they only warn. If there is no new data, the job
    writes nothing and returns a summary of the current production data. After a load, the other
    dashboard tables are rebuilt and the kudos model is retrained: on request, or automatically
    once any of them exists in the warehouse.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    extra_checks = load_configured_checks(warehouse) if with_configured_checks else ()
    hooks = [refresh_dashboard] * with_dashboard + [retrain_on_latest] * with_retraining
    if WeeklyJob(warehouse, halt_on, extra_checks, hooks).run(
        warehouse.input("api_pages")
    ):
        return warehouse.monthly_summary.read()
    return monthly_summary(warehouse.activities())


def weekly_batch_restart(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate failure and recovery of the weekly job, and return each athlete's final state.

    The job is stopped between the export and the watermark update, stopped again mid-load, run to
    completion and then rerun. Each attempt reopens the warehouse, so only stored state is shared.
    """
    warehouse = Warehouse(spark, sf_dir, root)
    for stop_at in (Step.EXPORTED, Step.LOAD_WRITTEN, None, None):
        job = WeeklyJob(Warehouse(spark, sf_dir, warehouse.root), stop_at=stop_at)
        with suppress(JobStopped):
            job.run(warehouse.input("api_pages"))
    return summarize_warehouse_state(warehouse)


def first_load_from_scratch(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Set up an empty warehouse, run the initial load, and return per-athlete load statistics."""
    warehouse = Warehouse(spark, sf_dir, root)
    pages = warehouse.input("api_pages")
    initialize_warehouse(warehouse, pages)
    WeeklyJob(warehouse).run(pages)
    load_stats = (
        warehouse.activities()
        .groupBy("athlete_id")
        .agg(
            count("*").alias("loaded_rows"),
            count_distinct("id").alias("distinct_ids"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
    watermarks = get_current_watermarks(warehouse.watermark_log.read())
    return load_stats.join(watermarks, "athlete_id", "right").fillna(0)
