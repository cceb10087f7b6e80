"""Tests for physical plan properties that affect performance at scale."""

import inspect
import re

import pytest

from revpulse.jobs import JOBS
from revpulse.operators.scorecard import scorecard
from revpulse.operators.snapshot import snapshot
from revpulse.policy import ANCHOR
from revpulse.sources.tables import ParquetTables
from tests.comparison import get_physical_plan

QUERY_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("revpulse.plans")
    and "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, small, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    tables = ParquetTables(spark, small)
    return lambda operator: get_physical_plan(
        operator(tables.accounts, tables.contracts, tables.usage, [ANCHOR])
    )


@pytest.mark.parametrize("name", QUERY_ONLY_JOBS)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    spark, small, name
):
    plan = get_physical_plan(JOBS[name](spark, small))
    assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize("operator", [scorecard, snapshot])
def test_logs_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    plan_of, operator
):
    (scan,) = [
        line for line in plan_of(operator).splitlines() if "daily_usage_logs" in line
    ]
    assert (
        "GreaterThanOrEqual(date,2026-10-03), LessThanOrEqual(date,2026-12-31)" in scan
    )
    assert (
        "ReadSchema: struct<account_id:string,date:date,compute_credits_consumed:double>"
        in scan
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("operator", "shuffles"), [(scorecard, 4), (snapshot, 3)])
def test_joins_reuse_aggregate_partitioning(plan_of, operator, shuffles):
    assert plan_of(operator).count("Exchange") == shuffles
