"""Tests for the main reports against hand-calculated results for five accounts."""

import pytest

from revpulse.errors import ConfigurationError
from revpulse.plans.dashboard import (
    dashboard_metrics,
    executive_summary,
    snapshot_master,
)
from revpulse.plans.executive import executive_scorecard
from revpulse.plans.outreach import draft_interventions
from revpulse.plans.scorecards import account_health_scorecard, scorecard_vs_snapshot
from revpulse.plans.triage import triage_table
from revpulse.policy import ActivationPolicy
from tests.comparison import rows
from tests.datasets import day


def test_scorecard(spark, five_accounts):
    assert rows(account_health_scorecard(spark, five_accounts)) == [
        ("A1", "Steady", "CSM-1", "Ada", "EMEA", 120_000, 2958.90, 2759, 120_000),
        ("A2", "Burst", "CSM-1", "Ada", "EMEA", 120_000, 2958.90, 1045, 0),
        ("A3", "Silent", "CSM-2", "Bo", "AMER", 300_000, 7397.26, 0, 0),
        ("A4", "Upgrade", None, None, None, 240_000, 5917.81, 5429, 240_000),
        ("A5", "Newcomer", None, None, None, 500_000, 2235.62, 160, 0),
    ]


def test_scorecard_includes_both_contracts_for_renewal_within_window(
    spark, five_accounts
):
    scorecard = account_health_scorecard(
        spark, five_accounts, anchor=day("2026-09-30")
    ).filter("account_id = 'A4'")
    assert rows(scorecard, "total_contracted_arr", "prorated_included_credits_90d") == [
        (360_000, 3945.21)
    ]


@pytest.mark.parametrize(
    ("quarter", "statuses"),
    [
        ("Q1", {"A1": "Unactivated", "A2": "Unactivated", "A4": "Unactivated"}),
        (
            "Q2",
            {
                "A1": "Unactivated",
                "A2": "Unactivated",
                "A3": "Onboarding",
                "A4": "Unactivated",
            },
        ),
        (
            "Q3",
            {
                "A1": "Unactivated",
                "A2": "Unactivated",
                "A3": "Unactivated",
                "A4": "Onboarding",
            },
        ),
        (
            "Q4",
            {
                "A1": "Activated",
                "A2": "Unactivated",
                "A3": "Unactivated",
                "A4": "Activated",
                "A5": "Onboarding",
            },
        ),
    ],
)
def test_snapshot_statuses(spark, five_accounts, quarter, statuses):
    snapshot = snapshot_master(spark, five_accounts, quarter=quarter)
    assert dict(rows(snapshot, "account_id", "activation_status")) == statuses


def test_custom_policy_changes_activation_statuses(spark, five_accounts):
    snapshot = snapshot_master(
        spark, five_accounts, policy=ActivationPolicy(gate_pct=30, grace_days=0)
    )
    statuses = dict(rows(snapshot, "account_id", "activation_status"))
    assert (statuses["A2"], statuses["A5"]) == ("Activated", "Unactivated")


def test_region_and_segment_filters(spark, five_accounts):
    assert rows(snapshot_master(spark, five_accounts, region="EMEA"), "account_id") == [
        ("A1",),
        ("A2",),
    ]
    assert rows(
        snapshot_master(spark, five_accounts, segment="Mid-Market"), "account_id"
    ) == [("A3",)]
    assert snapshot_master(
        spark, five_accounts, region="EMEA", segment="Mid-Market"
    ).isEmpty()
    assert triage_table(spark, five_accounts, region="LATAM").isEmpty()
    totals = rows(
        executive_summary(spark, five_accounts, region="AMER"), "quarter", "total_arr"
    )
    assert [total for _, total in totals] == ["$0K", "$300K", "$300K", "$300K"]


def test_rejects_unknown_quarter(spark, five_accounts):
    with pytest.raises(ConfigurationError, match="Q3 2026"):
        snapshot_master(spark, five_accounts, quarter="Q3 2026")


def test_dashboard_metrics(spark, five_accounts):
    def collect_metrics(**filters):
        metrics = dashboard_metrics(spark, five_accounts, **filters)
        return rows(metrics, "total_arr", "activated_arr", "risk_arr", "anomaly_count")

    assert collect_metrics(region="All", segment="All") == [
        ("$1.28M", "$860K", "$420K", "2 Accounts")
    ]
    assert collect_metrics(quarter="Q2", region="AMER", segment="All") == [
        ("$300K", "$300K", "$0K", "0 Accounts")
    ]
    assert collect_metrics(region="APAC", segment="All") == [
        ("$0", "$0", "$0", "0 Accounts")
    ]


def test_quarter_trend(spark, five_accounts):
    trend = executive_summary(spark, five_accounts)
    assert rows(
        trend, "quarter", "total_arr", "activated_arr", "risk_arr", "growth"
    ) == [
        ("Q1 2026", "$360K", "$0K", "$360K", "+0.0%"),
        ("Q2 2026", "$660K", "$300K", "$360K", "+0.0%"),
        ("Q3 2026", "$780K", "$240K", "$540K", "-20.0%"),
        ("Q4 2026", "$1.28M", "$860K", "$420K", "+258.3%"),
    ]


def test_triage_with_pinned_accounts(spark, five_accounts):
    table = triage_table(spark, five_accounts)
    assert rows(
        table,
        "position",
        "account",
        "arr",
        "usage",
        "health_color",
        "status",
        "flag",
        "action_text",
    ) == [
        (
            1,
            "Burst",
            "$120K",
            "34.8%",
            "Unknown",
            "Unactivated",
            "Spike & Drop",
            "Escalate to TAM",
        ),
        (
            2,
            "Silent",
            "$300K",
            "0%",
            "Green",
            "Unactivated",
            "Critical Data Discrepancy",
            "Audit CSM Sync",
        ),
        (
            3,
            "Upgrade",
            "$240K",
            "90.5%",
            "Unknown",
            "Activated",
            "Mid-Year Expansion",
            "Healthy",
        ),
        (
            4,
            "Newcomer",
            "$500K",
            "1.3%",
            "Unknown",
            "Onboarding",
            "Grace Period",
            "Deploying",
        ),
    ]


def test_executive_scorecard(spark, five_accounts):
    scorecard = executive_scorecard(spark, five_accounts)
    assert rows(
        scorecard,
        "account_name",
        "activation_status",
        "activated_arr",
        "edge_case_flag",
    ) == [
        ("Burst", "Unactivated", 0, "Stalled Adoption"),
        ("Newcomer", "Onboarding", 500_000, "New Customer Grace Period"),
        ("Silent", "Unactivated", 0, "Shelfware"),
        ("Steady", "Activated", 120_000, "Baseline / Healthy"),
        ("Unknown (STRAY)", "Quarantined", 0, "Orphaned Usage"),
        ("Upgrade", "Activated", 240_000, "Mid-Year Expansion"),
    ]


def test_draft_interventions(spark, five_accounts):
    drafts = dict(rows(draft_interventions(spark, five_accounts), "account", "draft"))
    assert set(drafts) == {"Burst", "Silent"}
    assert "Silent has a contracted ARR of $300,000.00" in drafts["Silent"]
    assert drafts["Burst"].endswith(
        "\nContext: System flagged Burst for Stalled Adoption."
    )


def test_scorecard_and_snapshot_differ_only_by_grace_period(spark, five_accounts):
    mismatches = scorecard_vs_snapshot(spark, five_accounts).filter("reason <> 'same'")
    assert rows(mismatches, "account_id", "reason") == [("A5", "grace_period")]
