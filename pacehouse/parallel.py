"""Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a non-blocking submit function. On exit, wait for all actions and propagate errors."""
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Action) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run actions concurrently and return their results in submission order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
