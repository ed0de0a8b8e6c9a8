"""Fault injection for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pacehouse.warehouse.versions import Version, VersionLog


@contextmanager
def crash_on_publish(
    table: str, afterwards: bool = False, skip: int = 0
) -> Iterator[None]:
    """Inject and expect a crash when publishing ``table``, after ``skip`` successful publishes."""
    original_publish = VersionLog.publish
    attempts = []

    def publish_with_failure(log: VersionLog, draft: Version) -> Version:
        if log.path.endswith(f"/{table}"):
            attempts.append(draft)
            if len(attempts) > skip:
                if afterwards:
                    original_publish(log, draft)
                raise RuntimeError("made-up crash")
        return original_publish(log, draft)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(VersionLog, "publish", publish_with_failure)
        yield
