"""Every job with a reference SQL query returns the same schema and rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from aislestats.catalog import JOBS
from aislestats.plain_sql import load_job_queries
from tests.support import assert_matches_sql

QUERIES = load_job_queries()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, as each uses only one core on small tables."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(job_name: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[job_name](spark, data_dir), data_dir, QUERIES[job_name])

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_query_has_a_registered_job():
    assert set(QUERIES) <= set(JOBS)
