"""Tests for retention, rep and outreach reports, using small datasets with hand-computed expected results."""

from datetime import datetime

from revpulse.plans import retention, triage
from revpulse.plans.alert_history import alert_episodes, alert_response
from revpulse.plans.executive import blended_activation_status
from revpulse.plans.growth import signup_cohort_retention
from revpulse.plans.outreach import draft_by_action
from revpulse.plans.scorecards import rep_book_ranking
from tests.comparison import rows
from tests.datasets import (
    ANCHOR,
    account,
    days_before_anchor,
    contract,
    day,
    log,
    make_full_year_customers,
)


def test_signup_cohort_retention(spark, make_tables):
    source = make_tables(
        accounts=[account("stays"), account("leaves")],
        contracts=[
            contract("1", "stays", "2026-07-01", ANCHOR),
            contract("2", "leaves", "2026-09-30", "2026-12-30", 40.0),
        ],
        daily_usage_logs=[log("stays", ANCHOR, 150.0)],
    )
    assert rows(signup_cohort_retention(spark, source)) == [
        (day("2026-07-01"), day("2026-09-30"), 0, 2, 2, 1, 1, 100, 40),
        (day("2026-07-01"), ANCHOR, 1, 2, 1, 1, 0, 50, 1000),
    ]


def test_net_revenue_retention(spark, make_tables):
    source = make_tables(
        accounts=list(map(account, ["grows", "churns", "active", "later"])),
        contracts=[
            contract("1", "grows", "2025-01-01", ANCHOR),
            contract("2", "grows", ANCHOR, "2027-12-31", 500.0),
            contract("3", "churns", "2025-01-01", "2025-12-31"),
            contract("4", "active", "2025-01-01", ANCHOR, 0.0),
            contract("5", "later", "2026-01-01", ANCHOR),
        ],
        daily_usage_logs=[log("active", "2025-12-31", 150.0)],
    )
    assert rows(retention.net_revenue_retention(spark, source)) == [
        ("Activated", None, 1, 0, 0, 0, None, None),
        ("Unactivated", None, 2, 1, 2000, 1500, 75, 50),
    ]


def test_renewal_risk(spark, make_tables):
    tables = make_full_year_customers("due", "renewed", "used")
    tables["contracts"] += [
        contract("extra", "due", "2026-01-01", days_before_anchor(-90), 200.0),
        contract("next", "renewed", "2027-01-01", days_before_anchor(-91)),
        contract("reversed", "used", "2029-01-01", "2028-01-01"),
    ]
    source = make_tables(**tables, daily_usage_logs=[log("used", ANCHOR, 150.0)])
    assert rows(retention.renewal_risk(spark, source)) == [
        ("due", None, days_before_anchor(-90), 90, "Unactivated", 1200, 1200),
        ("used", None, ANCHOR, 0, "Activated", 1000, 0),
    ]


def test_late_usage_restatement(spark, make_tables):
    usage = [
        ("lifted", 100.0, 1),
        ("lifted", 50.0, 2),
        ("same", 1.0, 2),
        ("punctual", 150.0, 1),
    ]
    logs = [log(key, ANCHOR, credits, delay_days) for key, credits, delay_days in usage]
    source = make_tables(
        **make_full_year_customers("lifted", "same", "punctual"), daily_usage_logs=logs
    )
    assert rows(retention.late_usage_restatement(spark, source)) == [
        (ANCHOR, "lifted", 1, 100, 150, "Unactivated", "Activated", True),
        (ANCHOR, "same", 1, 0, 1, "Unactivated", "Unactivated", False),
    ]


def test_rep_book_ranking(spark, make_tables):
    rep_by_account = {"A": "R1", "B": "R1", "C": "R2", "D": "nobody"}
    source = make_tables(
        csm_rep=[
            (f"R{number}", "Ada", "EMEA" if number < 4 else None, None)
            for number in (1, 2, 3, 4)
        ],
        accounts=[
            account(key, rep_id=rep_id) for key, rep_id in rep_by_account.items()
        ],
        contracts=make_full_year_customers(*rep_by_account)["contracts"],
        daily_usage_logs=[log(key, ANCHOR, 150.0) for key in "ACD"],
    )
    assert rows(rep_book_ranking(spark, source).drop("name", "region")) == [
        ("R1", 2, 2000, 1000, 50, 1),
        ("R2", 1, 1000, 1000, 100, 1),
        ("R3", 0, 0, 0, 0, 3),
        ("R4", 0, 0, 0, 0, 1),
    ]


def test_rep_work_queues_and_alert_coverage(spark, make_tables):
    account_ids = [f"A{index:02}" for index in range(13)]
    source = make_tables(
        accounts=list(map(account, account_ids)),
        contracts=[
            contract(key, key, "2026-01-01", ANCHOR, 100.0 * min(index, 10))
            for index, key in enumerate(account_ids)
        ],
        daily_usage_logs=[log("A05", ANCHOR, 75.0)],
        agent_actions=[
            (1, "A12", None, datetime(2026, 12, 2)),
            (2, "A11", None, datetime(2026, 12, 1, 23, 59)),
        ],
    )
    queue = rows(
        triage.rep_work_queues(spark, source),
        "position",
        "account_id",
        "waiting_accounts",
    )
    assert queue == [
        (position, key, 12)
        for position, key in enumerate(["A10", "A11", *account_ids[9:1:-1]], start=1)
    ]
    assert rows(triage.alert_coverage(spark, source)) == [
        (None, "Shelfware", 12, 1, 7000, 6000),
        (None, "Stalled Adoption", 1, 0, 500, 500),
    ]


def test_draft_by_action(spark, make_tables):
    queued_actions = [
        ("A", "Discount by Email"),
        ("A", "A Discount"),
        ("A", "email"),
        ("unknown", None),
    ]
    actions = [
        (action_id, key, label, datetime(2026, 1, 1))
        for action_id, (key, label) in enumerate(queued_actions)
    ]
    drafts = rows(
        draft_by_action(
            spark, make_tables(accounts=[account("A", "Acme")], agent_actions=actions)
        )
    )
    assert [row[2] for row in drafts] == ["Acme", "Acme", "Acme", ""]
    assert [row[3] for row in drafts] == ["email", "discount", "playbook", "playbook"]
    for (*_, name, _, subject, body), phrase in zip(
        drafts, ["48 hours", "15%", "Stalled Adoption"], strict=False
    ):
        assert subject == "Urgent: Intervention Required for Acme"
        assert body.startswith("Hi Team,\n\n") and name in body and phrase in body


def test_blended_activation_status(spark, make_tables):
    tables = make_full_year_customers("expanded", "short")
    tables["accounts"] += [account("new"), account("without contract")]
    tables["contracts"] += [
        contract(
            "addition", "expanded", days_before_anchor(5), "2027-12-31", 5000.0, 200
        ),
        contract("start", "new", days_before_anchor(44), ANCHOR),
    ]
    logs = [
        log("expanded", days_before_anchor(89), 450.0),
        log("short", ANCHOR, 147.0),
        log(None, ANCHOR, 3.0),
    ]
    source = make_tables(
        **tables, daily_usage_logs=[*logs, log("long ago", days_before_anchor(90), 1.0)]
    )
    assert rows(blended_activation_status(spark, source)) == [
        (None, None, None, None, 3, None, "Quarantined", 0),
        ("expanded", day("2026-01-01"), 6000, 900, 450, 50, "Activated", 6000),
        ("new", days_before_anchor(44), 1000, None, 0, None, "Onboarding", 1000),
        ("short", day("2026-01-01"), 1000, 300, 147, 49, "Unactivated", 0),
    ]


def test_alert_episodes_and_alert_response(spark, make_tables):
    source = make_tables(
        accounts=[account("A"), account("B")],
        contracts=[
            contract("1", "A", "2026-01-01", ANCHOR),
            contract("2", "A", "2026-10-01", ANCHOR, 2000.0),
            contract("3", "B", "2025-01-01", "2026-01-10"),
        ],
        daily_usage_logs=[log("A", "2026-03-01", 150.0), log("B", "2025-12-01", 30.0)],
        account_health=[("Green", "A", day("2026-02-16"), None)],
        agent_actions=[
            (action_id, "A", None, datetime(2026, *month_day))
            for action_id, month_day in enumerate([(2, 15), (2, 28), (3, 1)])
        ],
    )
    assert rows(alert_episodes(spark, source)) == [
        (
            "A",
            day("2026-02-15"),
            day("2026-02-28"),
            "Shelfware",
            1000,
            "Activated",
            2,
            day("2026-02-15"),
        ),
        (
            "A",
            day("2026-05-30"),
            day("2026-09-30"),
            "Critical Data Discrepancy",
            1000,
            "Onboarding",
            0,
            None,
        ),
        (
            "A",
            day("2026-11-15"),
            ANCHOR,
            "Critical Data Discrepancy",
            2000,
            "Open",
            0,
            None,
        ),
        (
            "B",
            day("2026-01-01"),
            day("2026-01-10"),
            "Severe Under-utilization",
            1000,
            "Absent",
            0,
            None,
        ),
    ]
    assert rows(alert_response(spark, source)) == [
        ("Critical Data Discrepancy", 2, 0, None, None, 0, 0),
        ("Severe Under-utilization", 1, 0, None, None, 0, 1000),
        ("Shelfware", 1, 1, 0, 100, None, 0),
    ]
