"""The tables of a warehouse and the source directory that feeds it."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pacehouse.files import Folder, CommitLog
from pacehouse.schema import ACTIVITY_SCHEMA, INPUT_SCHEMAS
from pacehouse.session import new_work_folder
from pacehouse.sources.inputs import input_path, read_input
from pacehouse.warehouse.exports import ExportLake
from pacehouse.warehouse.lease import DEFAULT_LEASE_DURATION, Lease
from pacehouse.warehouse.production import ProductionTable
from pacehouse.warehouse.table import VersionedTable
from pacehouse.warehouse.versions import Batch, Version, VersionLog


class Warehouse:
    """Catalog of the tables under ``root``. All state lives in storage, not in this object.

    Production, staging and the watermark log start as zero-copy references to ``activities``,
    ``staged_activities`` and ``last_extracted`` in the ``source`` directory that the warehouse is
    first opened with. Later sources only supply new pages, records and messages. Changes are
    written under ``root``, by default a new directory in the session's shared working directory.
    """

    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = spark
        self.source = Folder(spark, str(source)).path
        self.root = Folder(spark, str(root or new_work_folder(spark, "warehouse"))).path
        self._origin = self._first_source() if root else self.source

    def activities(self) -> DataFrame:
        """Read the production table, excluding columns added by backfills."""
        return self.production.read().select(*ACTIVITY_SCHEMA.names)

    def staged(self) -> DataFrame:
        """Read the staging table, conformed to the activity schema."""
        return self.staging.read().to(ACTIVITY_SCHEMA)

    def activity_tables(self) -> dict[str, DataFrame]:
        """Return production and staging, keyed by the table names used in scripts and reports."""
        return {"activities": self.activities(), "staged_activities": self.staged()}

    def staged_batch(self) -> Batch:
        """Return the batch identifier used to load the currently staged rows."""
        version = self.staging.latest()
        return version.change if version.batch else Batch(f"staging-{version.number}")

    def input(self, name: str) -> DataFrame:
        """Read an input table from the source directory."""
        return read_input(self.spark, self.source, name)

    def table(self, name: str) -> VersionedTable:
        """Return a table by name. The table does not have to exist yet."""
        if name in ("production", "staging", "watermark_log", "exports"):
            return getattr(self, name)
        return VersionedTable(self.spark, self._path(name))

    def table_names(self) -> list[str]:
        """List the tables that have been written to."""
        return Folder(self.spark, self._path("")).names()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table and return the stored rows."""
        return self.table(name).replace(rows).read()

    def quarantine(self, name: str) -> VersionedTable:
        """Return the quarantine table for ``name``."""
        return self.table(f"quarantined_{name}")

    def model(self, name: str) -> VersionedTable:
        """Return the table for a user-defined model, escaping its name to one path segment."""
        return self.table(f"model_{quote(name, safe='').replace('%', '+')}")

    def lease(self, duration: timedelta = DEFAULT_LEASE_DURATION) -> Lease:
        """Return an exclusive lease that prevents concurrent loads."""
        return Lease(self.spark, f"{self.root}/leases", duration)

    @cached_property
    def production(self) -> ProductionTable:
        """The production activities table that reports read from."""
        initial = self._initial("activities", keys=["id"])
        return ProductionTable(self.spark, self._path("production"), initial)

    @cached_property
    def staging(self) -> VersionedTable:
        """The staging table, which holds the next batch to load."""
        return VersionedTable(
            self.spark, self._path("staging"), self._initial("staged_activities")
        )

    @cached_property
    def watermark_log(self) -> VersionedTable:
        """The log of extraction timestamps for each athlete."""
        initial = self._initial("last_extracted")
        return VersionedTable(self.spark, self._path("watermark_log"), initial)

    @cached_property
    def extracted_runs(self) -> VersionedTable:
        """The extraction runs of each batch. Runs that returned rows have a ``last_page``."""
        return self.table("extracted_runs")

    @cached_property
    def finished_batches(self) -> VersionLog:
        """A metadata-only log of the batches that the weekly job has completed or abandoned."""
        return VersionLog(self.spark, f"{self.root}/finished_batches")

    @cached_property
    def monthly_summary(self) -> VersionedTable:
        """The running monthly summary for the dashboard."""
        return self.table("monthly_summary")

    @cached_property
    def check_results(self) -> VersionedTable:
        """The pass or fail message of every data quality check that has run."""
        return self.table("check_results")

    @cached_property
    def exports(self) -> ExportLake:
        """The data lake of dated exports."""
        return ExportLake(self.spark, self._path("exports"))

    def superseded_folders(self, keep: int) -> list[str]:
        """List data directories not referenced by the last ``keep`` versions of any table.

        The library never deletes published data. Use this list to enforce a retention policy.
        """
        if keep < 1:
            raise ValueError("at least the newest version has to be kept")
        expired, retained = set(), set()
        for name in self.table_names():
            for age, version in enumerate(reversed(self.table(name).history())):
                (retained if age < keep else expired).update(
                    version.folders + version.overlays
                )
        return sorted(
            folder for folder in expired - retained if folder.startswith(self._path(""))
        )

    def _first_source(self) -> str:
        commit_log = CommitLog(self.spark, f"{self.root}/origin")
        if commit_log.last_number() < 0:
            # Avoid permanently recording a mistyped path as the warehouse's origin.
            if not Folder(self.spark, self.source).exists():
                return self.source
            commit_log.claim(0, self.source)
        return commit_log.read(0)

    def _path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _initial(self, table: str, keys: Sequence[str] = ()) -> Version:
        empty_version = Version(keys=list(keys)).shaped_like(INPUT_SCHEMAS[table])
        return empty_version.followed_by(
            "initial", folders=[input_path(self._origin, table)]
        )
