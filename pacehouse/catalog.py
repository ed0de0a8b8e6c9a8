"""Job discovery. A job is a library function whose first parameters are ``spark, sf_dir, root``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "streaming", "learning")
JOB_PARAMETERS = ["spark", "sf_dir", "root"]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (
        importlib.import_module(f"pacehouse.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow the common ones."""
    return list(inspect.signature(job).parameters.values())[len(JOB_PARAMETERS) :]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return (
        list(inspect.signature(member).parameters)[: len(JOB_PARAMETERS)]
        == JOB_PARAMETERS
    )
