"""Tests that each job matches its reference SQL on realistic, edge case and empty tables.

The edge case ("awkward") tables run with automatic broadcast joins disabled, so they get the same query plans
as a full-size dataset.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from revpulse.crosscheck import has_statement
from revpulse.jobs import JOBS
from tests.comparison import assert_matches_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, medium, awkward, empty):
    """Run the selected comparisons concurrently, since jobs this small spend most of their time waiting."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scenarios = {
        "realistic": (spark, medium),
        "awkward": (no_broadcast_spark, awkward),
        "empty": (spark, empty),
    }

    def compare(name, tables):
        session, source = scenarios[tables]
        return assert_matches_reference_sql(JOBS[name](session, source), name, source)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(request, comparisons, name, tables):
    row_count = comparisons[request.node.nodeid].result()
    assert (
        row_count > 0 or tables == "empty"
    ), f"the {tables} tables give {name} nothing to find"
