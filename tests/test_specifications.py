"""Test that every job with a SQL specification returns the same rows as that specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pacehouse.catalog import discover_jobs
from pacehouse.specifications import list_specifications
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_same_rows, run_specification
from tests.support.rows import land

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_specifications()
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    rows_by_table = edge_case_tables() if request.param == "awkward" else {}
    return land(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected job. Jobs mostly wait on small inputs, so they run concurrently."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def run_job(name: str):
        return JOBS[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_specification(name, tables, results):
    assert_same_rows(results[name].result(), run_specification(tables, name))
