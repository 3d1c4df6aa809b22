"""Compare every job that has an exact result with its reference SQL, on the sample tables and a corrupted copy."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendloom.jobs import get_all_jobs
from spendloom.plain_sql import has_plain_sql
from spendloom.primitives import components, ordering
from tests.compare import diff_tables, get_physical_plan, run_reference_sql
from tests.scramble import write_corrupted_tables

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(filter(has_plain_sql, JOBS))


@pytest.fixture(scope="class", params=["sample", "damaged_with_hot_keys"])
def tables(request):
    return request.param


@pytest.fixture(scope="class")
def data_dir(tables, samples, tmp_path_factory):
    if tables == "sample":
        yield str(samples / "sf0.01")
        return
    corrupted_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_tables(samples / "sf0.01", corrupted_dir)
    with pytest.MonkeyPatch.context() as patch:
        # Lower the per-task limits so that hot keys exceed them and exercise the code paths used at cluster scale.
        patch.setattr(ordering, "MAX_GROUP_ROWS", 5)
        patch.setattr(components, "MAX_TASK_LINKS", 20)
        yield str(corrupted_dir)


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield a (plan, rows) future per selected job. Jobs this small use only one core, so they run concurrently."""

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return get_physical_plan(result), result.toArrow()

    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


class TestExactJobs:
    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
    def test_job_matches_reference_sql(self, tables, data_dir, results, name):
        expected = run_reference_sql(name, data_dir)
        if tables == "sample":
            assert expected.num_rows > 0
        _, actual = results[name].result()
        assert diff_tables(actual, expected) == ""

    @pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
    def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
        self, results, name
    ):
        plan, _ = results[name].result()
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        )
