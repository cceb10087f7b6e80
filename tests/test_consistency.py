"""Reconciliation tests: reports agree on shared metrics, and transformations preserve totals."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from revpulse.plans.contracts import entitlement_timeline, merge_contract_islands
from revpulse.plans.daily_revenue import daily_activated_arr
from revpulse.plans.dashboard import dashboard_metrics, executive_summary, slice_cube
from revpulse.plans.growth import monthly_arr_bridge
from revpulse.plans.retention import gate_sensitivity, status_transitions
from revpulse.plans.triage import risk_breakdown
from revpulse.policy import STANDARD_POLICY, ActivationPolicy
from revpulse.sources.tables import ParquetTables
from tests.comparison import rows


def total(df, expression):
    return df.agg(F.sum(expr(expression))).first()[0]


@pytest.mark.parametrize(
    "policy",
    [STANDARD_POLICY, ActivationPolicy(window_days=120, gate_pct=25, grace_days=0)],
)
def test_arr_reconciles_across_reports(spark, awkward, policy):
    summary_rows = rows(
        executive_summary(spark, awkward, policy=policy),
        "quarter",
        "total_raw",
        "activated_raw",
    )
    quarterly_arr = [row[1:] for row in summary_rows]
    contracted_arr, activated_arr = quarterly_arr[-1]

    grand_totals_df = slice_cube(spark, awkward, policy=policy).filter(
        "all_regions AND all_segments"
    )
    assert [
        row[1:]
        for row in rows(grand_totals_df, "anchor_date", "total_arr", "activated_arr")
    ] == quarterly_arr
    quarter_ends_df = daily_activated_arr(spark, awkward, policy=policy).filter(
        "date = last_day(date) AND month(date) % 3 = 0"
    )
    assert [
        row[1:] for row in rows(quarter_ends_df, "date", "total_arr", "activated_arr")
    ] == quarterly_arr

    metrics_df = dashboard_metrics(
        spark, awkward, region="All", segment="All", policy=policy
    )
    assert rows(metrics_df, "total_raw", "activated_raw") == [
        (contracted_arr, activated_arr)
    ]
    scenario = {
        "windows": [policy.window_days],
        "gates": [policy.gate_pct],
        "graces": [policy.grace_days],
    }
    assert rows(gate_sensitivity(spark, awkward, **scenario), "activated_arr") == [
        (activated_arr,)
    ]
    assert total(
        risk_breakdown(spark, awkward, policy=policy), "risk_arr"
    ) == pytest.approx(contracted_arr - activated_arr)
    latest_transitions_df = status_transitions(spark, awkward, policy=policy).filter(
        "month(anchor_date) = 12"
    )
    assert total(latest_transitions_df, "arr_after") == pytest.approx(contracted_arr)


def test_arr_bridge_reconciles_opening_and_closing_balances(spark, awkward):
    bridge_rows = rows(monthly_arr_bridge(spark, awkward))
    assert [sum(row[1:-1]) for row in bridge_rows] == pytest.approx(
        [row[-1] for row in bridge_rows]
    )
    assert [row[1] for row in bridge_rows[1:]] == [row[-1] for row in bridge_rows[:-1]]


def test_islands_and_timelines_preserve_contract_totals(spark, awkward):
    contracts_df = ParquetTables(spark, awkward).contracts.dropna(
        subset=["account_id", "start_date", "end_date"]
    )
    islands_df = merge_contract_islands(spark, awkward)
    assert total(islands_df, "contracts_in_island") == contracts_df.count()
    assert total(islands_df, "total_commit_dollars") == pytest.approx(
        total(contracts_df, "annual_commit_dollars")
    )
    contract_days = total(
        contracts_df, "greatest(datediff(end_date, start_date) + 1, 0)"
    )
    timeline_df = entitlement_timeline(spark, awkward)
    assert (
        total(timeline_df, "live_contracts * (datediff(valid_to, valid_from) + 1)")
        == contract_days
    )
