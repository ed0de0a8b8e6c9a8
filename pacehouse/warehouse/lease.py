"""Lease-based locking that prevents concurrent load attempts on a warehouse.

Attempts acquire sequentially numbered leases. The next number becomes available once the previous
lease is released or expires after a crash, so there are no stale lock files to remove.
"""

import time
from datetime import timedelta
from typing import Self

from pyspark.sql import SparkSession

from pacehouse.files import CommitLog

DEFAULT_LEASE_DURATION = timedelta(hours=6)


class WarehouseBusy(RuntimeError):
    """Raised when another attempt holds the lease or this attempt has lost it."""


class Lease:
    """Context manager that holds the lease at ``path``, valid for ``duration`` per renewal."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        duration: timedelta = DEFAULT_LEASE_DURATION,
    ):
        self._journal = CommitLog(spark, path)
        self._holder = spark.sparkContext.applicationId
        self._term = duration
        self._number = -1

    def __enter__(self) -> Self:
        self._number = self._journal.last_number()
        if self._number >= 0:
            latest = self._journal.read(self._number)
            if latest["until"] > time.time():
                raise WarehouseBusy(
                    f"{latest['holder']} holds the lease in {self._journal.path}"
                )
        self.renew()
        return self

    def __exit__(self, *_) -> None:
        self._claim_next(until=0)

    def renew(self) -> None:
        """Extend the lease. Fails if it was revoked, or expired and another attempt acquired it."""
        if not self._claim_next(time.time() + self._term.total_seconds()):
            raise WarehouseBusy(
                f"this attempt has lost the lease in {self._journal.path}"
            )

    def revoke(self) -> None:
        """Force-release a crashed attempt's lease. A live holder fails on its next renewal."""
        self._number = self._journal.last_number()
        self._claim_next(until=0)

    def _claim_next(self, until: float) -> bool:
        claimed = self._journal.claim(
            self._number + 1, {"holder": self._holder, "until": until}
        )
        if claimed:
            self._number += 1
        return claimed
