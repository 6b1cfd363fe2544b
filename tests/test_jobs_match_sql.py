"""Tests that every job with an exactly defined result matches its plain SQL reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dropmart.catalog import JOBS
from dropmart.plain_sql import has_plain_sql, load_plain_sql
from tests.comparing import assert_same_rows, run_sql

INPUT_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

# Surrogate key values are arbitrary, so a query may omit them. All other columns are required.
SURROGATE_KEYS = {
    "hub_key",
    "courier_key",
    "fact_id",
    "raw_order_id",
    "raw_delivery_id",
}


@pytest.fixture(
    scope="module", params=[name for name, job in JOBS.items() if has_plain_sql(job)]
)
def runs(spark, request):
    """Run one job on all datasets concurrently, since a single run leaves most cores idle."""
    job = JOBS[request.param]

    def run_job_and_sql(data_dir):
        columns, expected = run_sql(data_dir, load_plain_sql(job))
        result_df = job(spark.newSession(), data_dir)
        result_df = result_df.drop(*(SURROGATE_KEYS - set(columns)))
        assert result_df.columns == columns
        return result_df.collect(), expected

    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(run_job_and_sql, request.getfixturevalue(name))
            for name in INPUT_FIXTURES
        }


@pytest.mark.parametrize("inputs", INPUT_FIXTURES)
def test_job_matches_reference_sql(runs, inputs):
    actual, expected = runs[inputs].result()
    assert_same_rows(actual, expected)
    assert expected or inputs == "empty_dir"
