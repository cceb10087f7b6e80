"""Boundary tests that check each business rule on both sides of its threshold."""

from datetime import timedelta

from revpulse.plans.contracts import (
    allocate_commit_to_days,
    contract_burn_down,
    merge_contract_islands,
    renewal_chains,
)
from revpulse.plans.dashboard import snapshot_master
from revpulse.plans.detectors import (
    detect_idle_streaks,
    detect_overage,
    detect_post_contract,
    detect_spike_drop,
)
from revpulse.plans.pulse import weekly_health_snapshots
from revpulse.plans.retention import time_to_activation
from revpulse.plans.scorecards import account_health_scorecard
from revpulse.plans.triage import route_anomalies
from tests.comparison import rows
from tests.datasets import ANCHOR, account, days_before_anchor, contract, day, log


def make_full_year_tables(make_tables, logs, credits=100, **extra_tables):
    """Build source tables with one full-year contract for each account in the usage logs."""
    account_ids = sorted({account_id for _, account_id, *_ in logs})
    contracts = [
        contract(f"C-{key}", key, "2026-01-01", ANCHOR, credits=credits)
        for key in account_ids
    ]
    return make_tables(
        accounts=[account(key) for key in account_ids],
        contracts=contracts,
        daily_usage_logs=logs,
        **extra_tables,
    )


def test_only_overlapping_contracts_merge_into_islands(spark, make_tables):
    terms = {
        "overlap": [("01-01", "06-30"), ("06-01", "12-31")],
        "touch": [("01-01", "06-30"), ("06-30", "12-31")],
        "adjacent": [("01-01", "06-30"), ("07-01", "12-31")],
        "contained": [("01-01", "11-30"), ("03-01", "04-30"), ("11-01", "12-31")],
        "backwards": [("05-01", "04-01"), ("05-01", "04-01"), ("05-01", "06-01")],
    }
    contracts = [
        contract(f"{name}-{index}", name, f"2026-{start}", f"2026-{end}")
        for name, dates in terms.items()
        for index, (start, end) in enumerate(dates)
    ]
    islands_df = merge_contract_islands(spark, make_tables(contracts=contracts))
    assert rows(islands_df, "account_id", "island_id", "contracts_in_island") == [
        ("adjacent", 1, 1),
        ("adjacent", 2, 1),
        ("backwards", 1, 1),
        ("backwards", 2, 1),
        ("backwards", 3, 1),
        ("contained", 1, 3),
        ("overlap", 1, 2),
        ("touch", 1, 2),
    ]


def test_usage_window_covers_exactly_90_days(spark, make_tables):
    logs = [
        log("A", days_before_anchor(days), credits)
        for days, credits in [(90, 1.0), (89, 2.0), (0, 4.0), (-1, 8.0)]
    ]
    source = make_full_year_tables(make_tables, logs)
    assert rows(account_health_scorecard(spark, source), "credits_consumed_90d") == [
        (6,)
    ]
    assert rows(snapshot_master(spark, source), "compute_credits_consumed") == [(6,)]


def test_scorecard_activates_at_exactly_50_percent(spark, make_tables):
    cases = {"exact": (100, 120.0), "under": (100, 119.75), "no_credits": (0, 120.0)}
    source = make_tables(
        accounts=[account(key) for key in cases],
        contracts=[
            contract(key, key, days_before_anchor(72), ANCHOR, credits=cases[key][0])
            for key in cases
        ],
        daily_usage_logs=[log(key, ANCHOR, cases[key][1]) for key in cases],
    )
    activated_arr = rows(
        account_health_scorecard(spark, source), "account_id", "activated_arr"
    )
    assert dict(activated_arr) == {"exact": 1000, "under": 0, "no_credits": 0}


def test_grace_period_ends_on_day_45(spark, make_tables):
    contracts = [
        contract(str(age), str(age), days_before_anchor(age), ANCHOR)
        for age in (44, 45)
    ]
    snapshot_df = snapshot_master(
        spark, make_tables(accounts=[account("44"), account("45")], contracts=contracts)
    )
    assert rows(snapshot_df, "account_id", "activation_status") == [
        ("44", "Onboarding"),
        ("45", "Unactivated"),
    ]


def test_anomalies_are_routed_by_consumption_pct_and_health_color(spark, make_tables):
    usage = {
        "green": 0.0,
        "lower": 0.0,
        "red": 0.0,
        "24.9": 74.75,
        "25": 75.0,
        "negative": -3.0,
        "50": 150.0,
    }
    ratings = [
        ("Green", "green", ANCHOR, 1.0),
        ("green", "lower", ANCHOR, 1.0),
        ("Red", "red", ANCHOR, 1.0),
    ]
    source = make_full_year_tables(
        make_tables,
        [log(key, ANCHOR, usage[key]) for key in usage],
        account_health=ratings,
    )
    assert dict(rows(route_anomalies(spark, source), "account_id", "flag")) == {
        "green": "Critical Data Discrepancy",
        "lower": "Shelfware",
        "red": "Shelfware",
        "24.9": "Severe Under-utilization",
        "25": "Stalled Adoption",
        "negative": "Stalled Adoption",
    }


def test_health_color_thresholds(spark, make_tables):
    expected = {
        1080.0: "Green",
        1079.0: "Yellow",
        115.0: "Yellow",
        55.0: "Green",
        25.0: "Yellow",
        24.99: "Red",
    }
    source = make_full_year_tables(
        make_tables, [log(str(credits), "2026-01-20", credits) for credits in expected]
    )
    first_week_df = weekly_health_snapshots(spark, source).filter("date = '2026-01-01'")
    assert {
        float(key): color
        for key, color in rows(first_week_df, "account_id", "health_color")
    } == expected


def test_spike_and_drop_thresholds(spark, make_tables):
    usage = {
        "both": (150.0, 74.75),
        "never_high": (149.75, 0.0),
        "not_low": (150.0, 75.0),
    }
    logs = [
        log(key, days_before_anchor(days), usage[key][window])
        for key in usage
        for window, days in enumerate((90, 89))
    ]
    assert rows(
        detect_spike_drop(spark, make_full_year_tables(make_tables, logs)), "account_id"
    ) == [("both",)]


def test_overage_requires_all_12_months(spark, make_tables):
    logs = [
        log(str(count), f"2026-{month:02}-05", 42.0)
        for count in (11, 12)
        for month in range(1, count + 1)
    ]
    assert rows(
        detect_overage(spark, make_full_year_tables(make_tables, logs, credits=35)),
        "account_id",
    ) == [("12",)]


def test_post_contract_usage_is_flagged_from_day_90(spark, make_tables):
    logs = [log("A", days_before_anchor(-days), 1.0) for days in (89, 90)]
    assert rows(
        detect_post_contract(spark, make_full_year_tables(make_tables, logs)),
        "days_after_end",
    ) == [(90,)]


def test_idle_streak_requires_at_least_14_days(spark, make_tables):
    logs = [
        log("A", usage_date, 1.0) for usage_date in ("2026-01-14", "2026-01-29")
    ] + [log("A", "2026-06-01", 0.0)]
    assert rows(
        detect_idle_streaks(spark, make_full_year_tables(make_tables, logs))
    ) == [
        ("A", day("2026-01-15"), day("2026-01-28"), 14, False),
        ("A", day("2026-01-30"), ANCHOR, 336, True),
    ]


def test_account_can_activate_when_refund_leaves_window(spark, make_tables):
    logs = [log("A", "2026-01-01", -10.0), log("A", "2026-02-01", 150.0)]
    assert rows(
        time_to_activation(spark, make_full_year_tables(make_tables, logs)),
        "days_to_activation",
    ) == [(90,)]


def test_usage_is_attributed_to_larger_contract_only_while_active(spark, make_tables):
    contracts = [
        contract("open", "A", "2026-01-01", "9999-12-31", commit=1.0),
        contract("boost", "A", "2026-03-01", "2026-03-31", commit=2.0, credits=1),
    ]
    logs = [
        log("A", usage_date, 1.0)
        for usage_date in ("2026-02-28", "2026-03-01", "2026-03-31", "2026-04-01")
    ]
    burn_down_df = contract_burn_down(
        spark, make_tables(contracts=contracts, daily_usage_logs=logs)
    )
    assert rows(burn_down_df, "contract_id", "logs", "exhausted_on") == [
        ("boost", 2, day("2026-03-31")),
        ("open", 2, None),
    ]


def test_long_renewal_chain_resolves_to_root_contract(spark, make_tables):
    start_dates = [
        day("1990-01-01") + timedelta(days=10 * index) for index in range(1100)
    ]
    contracts = [
        contract(f"C{index:04}", "A", start, start + timedelta(days=9))
        for index, start in enumerate(start_dates)
    ]
    actual = rows(
        renewal_chains(spark, make_tables(contracts=contracts)),
        "contract_id",
        "root_contract_id",
        "renewals",
    )
    assert actual == [(f"C{index:04}", "C0000", index) for index in range(1100)]


def test_allocation_is_exact_when_products_exceed_64_bits(spark, make_tables):
    weights = [7 * 10**13, 11 * 10**13, 13 * 10**13]
    cents = 999_999_999_999
    source = make_tables(
        accounts=[account("A")],
        contracts=[contract("C", "A", "2026-01-01", ANCHOR, commit=cents / 100)],
        daily_usage_logs=[
            log("A", days_before_anchor(9 - index), weight / 100)
            for index, weight in enumerate(weights)
        ],
    )
    first_share, second_share = (
        cents * weight // sum(weights) for weight in weights[:2]
    )
    allocations = rows(
        allocate_commit_to_days(spark, source), "date", "allocated_cents"
    )
    assert [share for _, share in allocations] == [
        first_share,
        second_share,
        cents - first_share - second_share,
    ]
