"""The transaction log of a table's published versions.

Spark cannot update a Parquet table atomically, but a load must be all-or-nothing. Every change is
therefore written to new directories, and a version is a small manifest listing the directories to
read. It also records the batches applied so far, which makes retries idempotent.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pacehouse.files import CommitLog


class Batch(NamedTuple):
    """Idempotency key for a write. A stream uses a fixed ``name`` and increments ``number``."""

    name: str
    number: int = 0


class PublishConflict(RuntimeError):
    """Raised when a concurrent writer published first. The change must be prepared again."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. Version -1 represents a table that does not exist yet.

    ``folders`` hold the base rows. A row in ``overlays`` replaces base rows with the same ``keys``,
    with the latest overlay taking precedence. ``backfilled`` maps each backfilled column to the
    declaration of the field that populates it.
    """

    number: int = -1
    operation: str | None = None
    batch: str | None = None
    columns: dict | None = None
    keys: list[str] = field(default_factory=list)
    partitioned_by: str | None = None
    folders: list[str] = field(default_factory=list)
    overlays: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    backfilled: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(self.columns)

    @property
    def change(self) -> Batch:
        """The batch that produced this version, or a fallback based on the version number."""
        if self.batch is None:
            return Batch("version", self.number)
        return Batch(self.batch, self.applied[self.batch])

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch was applied in this version or an earlier one."""
        return batch is not None and self.applied.get(batch.name, -1) >= batch.number

    def shaped_like(
        self, schema: StructType, partitioned_by: str | None = None
    ) -> "Version":
        """Return a copy of this version with the given schema and partition column."""
        return replace(
            self, columns=schema.toNullable().jsonValue(), partitioned_by=partitioned_by
        )

    def followed_by(
        self, operation: str, batch: Batch | None = None, **changes: Any
    ) -> "Version":
        """Return an unpublished draft of the next version."""
        return replace(
            self,
            number=self.number + 1,
            operation=operation,
            batch=batch.name if batch else None,
            applied=self.applied | ({batch.name: batch.number} if batch else {}),
            **changes,
        )

    def partitions(self) -> list[str]:
        """Return the sorted, distinct partition values of this version's directories."""
        return sorted(
            {
                parse_partition_value(folder, self.partitioned_by)
                for folder in self.folders
            }
        )

    def split(self, partitions: Collection[str]) -> tuple[list[str], list[str]]:
        """Split the data directories into those in the given partitions and the rest."""
        matched, unmatched = [], []
        for folder in self.folders:
            is_match = parse_partition_value(folder, self.partitioned_by) in partitions
            (matched if is_match else unmatched).append(folder)
        return matched, unmatched


def parse_partition_value(folder: str, column: str | None) -> str | None:
    """Return a partition column's value from a Hive-style path, or None if it is absent."""
    segments = (segment.partition("=") for segment in folder.split("/"))
    return {name: value for name, separator, value in segments if separator}.get(column)


class VersionLog:
    """The version history of the table at ``path``.

    An ``initial`` version references existing external files. It is readable immediately and is
    recorded as version 0 when the first change is published.
    """

    def __init__(self, spark: SparkSession, path: str, initial: Version | None = None):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/versions")
        self._initial = initial or Version()
        self._newest = Version()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        number = self._journal.last_number(self._newest.number)
        if number > self._newest.number:
            self._newest = Version(**self._journal.read(number))
        return number >= 0

    def latest(self) -> Version:
        """Return the latest version."""
        return self._newest if self.exists() else self._initial

    def version(self, number: int) -> Version:
        """Return the version with the given number."""
        latest = self.latest()
        if not 0 <= number <= latest.number:
            raise LookupError(f"{self.path} has no version {max(number, 0)}")
        return (
            latest if number == latest.number else Version(**self._journal.read(number))
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(self.latest().number + 1)]

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has been published."""
        return self.latest().has_applied(batch)

    def again(self, batch: Batch) -> Batch:
        """Return the batch with its next attempt number, for intentional reprocessing."""
        return Batch(batch.name, self.latest().applied.get(batch.name, -1) + 1)

    def before(self, batch: Batch) -> Version:
        """Return the version preceding the batch, or the latest if the batch is not applied."""
        version = self.latest()
        while version.has_applied(batch):
            version = self.version(version.number - 1) if version.number else Version()
        return version

    def publish(self, draft: Version) -> Version:
        """Commit a draft as the latest version. Raises `PublishConflict` if its number is taken."""
        if draft.number == 1 and not self.exists():
            self._journal.claim(0, asdict(self._initial))
        if not self._journal.claim(draft.number, asdict(draft)):
            raise PublishConflict(
                f"version {draft.number} of {self.path} is already published"
            )
        self._newest = draft
        return draft

    def roll_back(self, number: int) -> Version:
        """Restore an earlier version as a new version. Rolled-back batches can be loaded again."""
        restored = replace(self.version(number), number=self.latest().number)
        return self.publish(restored.followed_by("rollback"))
