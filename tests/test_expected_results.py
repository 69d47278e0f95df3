"""Check that every job expressible in SQL matches the schema and rows of its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayledger.expected import load_expected_queries
from stayledger.jobs import JOBS
from tests.support.awkward import write_awkward_tables
from tests.support.compare import assert_matches_job_sql
from tests.support.inputs import TABLES, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        yield sample_dir
    elif request.param == "empty":
        yield write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
        )
    else:
        # Disable automatic broadcast joins so the edge cases exercise the join strategies used for large inputs.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield write_awkward_tables(tmp_path_factory.mktemp("awkward"))
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each job uses only one core on tables this small."""

    def compare(job: str) -> None:
        assert_matches_job_sql(JOBS[job](spark, data_dir), job, data_dir)

    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(5)
    yield {
        job: pool.submit(compare, job)
        for job in load_expected_queries()
        if job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", load_expected_queries())
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
