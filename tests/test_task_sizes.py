"""Tests that the partition count scales with input size so that task size stays bounded."""

import re

import pytest
from revpulse.plans.outreach import intervention_effect
from revpulse.plans.retention import time_to_activation
from revpulse.sources import sizes
from revpulse.sources.tables import ParquetTables
from tests.comparison import assert_matches_reference_sql, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def log_tasks(spark, awkward, monkeypatch) -> int:
    """Lower TASK_BYTES so the edge-case logs need more tasks than the session default, and return that task count."""
    num_tasks = spark.sparkContext.defaultParallelism + sizes.get_shuffle_partitions(
        spark
    )
    monkeypatch.setattr(
        sizes,
        "TASK_BYTES",
        sizes.get_source_bytes(ParquetTables(spark, awkward).usage) // num_tasks,
    )
    return num_tasks


def get_window_partition_count(plan: str) -> int:
    return int(
        re.search(
            r"Window .*?Exchange hashpartitioning\(account_id#\d+, (\d+)\)",
            plan,
            re.DOTALL,
        )[1]
    )


def test_intervention_effect_partition_count_scales_with_log_size(
    spark, awkward, log_tasks, monkeypatch
):
    monkeypatch.setattr("revpulse.operators.joins.materialize", lambda df: df)
    effects = intervention_effect(spark, awkward)
    assert get_window_partition_count(get_physical_plan(effects)) >= log_tasks
    assert_matches_reference_sql(effects, "intervention_effect", awkward)


def test_days_are_exploded_into_window_boundaries_after_last_shuffle(
    spark, awkward, log_tasks
):
    activations = time_to_activation(spark, awkward)
    plan = get_physical_plan(activations)
    assert plan.index("Generate inline") < plan.index("Exchange")
    assert get_window_partition_count(plan) >= log_tasks
    assert_matches_reference_sql(activations, "time_to_activation", awkward)
