"""Tests for usage reports and detectors, using small datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from revpulse.models.usage_patterns import usage_trend_forecast
from revpulse.plans import detectors, usage
from revpulse.plans.estimates import approx_heavy_accounts
from revpulse.plans.outreach import intervention_effect
from tests.comparison import rows
from tests.datasets import (
    ANCHOR,
    account,
    days_before_anchor,
    day,
    log,
    make_full_year_customers,
)


def test_monthly_usage(spark, make_tables):
    logs = [
        *[log("A", "2026-01-31", 10.0)] * 2,
        log("A", "2026-01-01", 10.0),
        log("A", "2026-02-01", 10.0),
    ]
    source = make_tables(
        daily_usage_logs=[*logs, log("A", "2025-12-31", -5.0), log(None, ANCHOR, 1.0)]
    )
    assert rows(usage.monthly_usage(spark, source)) == [
        ("A", 2025, 12, 1, 1, -5, None),
        ("A", 2026, 1, 3, 2, 30, 0.75),
        ("A", 2026, 2, 1, 1, 10, 0.25),
    ]


def test_daily_usage_spine(spark, make_tables):
    logs = [
        log("A", "2025-12-29", 1.0),
        log("A", "2026-01-02", 4.0),
        log("A", "2026-01-02", None),
    ]
    source = make_tables(
        accounts=[account("A"), account("B")],
        daily_usage_logs=[*logs, log("stray", ANCHOR, 1.0)],
    )
    spine = rows(usage.daily_usage_spine(spark, source))
    assert [row[2:] for row in spine[:365]] == [
        (0, 0, 3),
        (2, 4, 0),
        *((0, 0, idle_days) for idle_days in range(1, 364)),
    ]
    assert [row[2:] for row in spine[365:]] == [(0, 0, None)] * 365
    assert (spine[0][:2], spine[-1][:2]) == (("A", day("2026-01-01")), ("B", ANCHOR))


def test_rolling_usage(spark, make_tables):
    credits_by_age = {90: 1.0, 89: 2.0, 30: 4.0, 29: 8.0, 0: -16.0}
    source = make_tables(
        daily_usage_logs=[
            log("A", days_before_anchor(age), credits)
            for age, credits in credits_by_age.items()
        ]
    )
    rolling_sums = [row[2:] for row in rows(usage.rolling_usage(spark, source))]
    assert rolling_sums == [(1, 1, 1), (2, 3, 3), (4, 4, 7), (8, 12, 15), (-16, -8, -2)]


def test_approx_heavy_accounts(spark, make_tables):
    logs = [
        log(key, ANCHOR, 1.0)
        for key, count in {"flood": 992, "at": 5, "under": 3}.items()
        for _ in range(count)
    ]
    source = make_tables(
        daily_usage_logs=[
            *logs,
            log("under", "2026-09-30", 1.0),
            log(None, ANCHOR, 1.0),
        ]
    )
    assert rows(approx_heavy_accounts(spark, source)) == [
        (day("2026-07-01"), "under", 1, 1),
        (day("2026-10-01"), "at", 5, 1000),
        (day("2026-10-01"), "flood", 992, 1000),
    ]


def test_usage_trend_forecast(spark, make_tables):
    series = {
        "rising": {10: 10.0, 11: 20.0, 12: 30.0},
        "falling": {10: 60.0},
        "short": {11: 5.0, 12: 5.0},
    }
    logs = [
        log(key, f"2026-{month}-01", credits)
        for key in series
        for month, credits in series[key].items()
    ]
    source = make_tables(accounts=list(map(account, series)), daily_usage_logs=logs)
    assert rows(usage_trend_forecast(spark, source)) == [
        ("falling", 3, -30, 350, 0),
        ("rising", 3, 10, -90, 150),
    ]


def test_detect_month1_burn(spark, make_tables):
    logs = [
        log("at", "2026-01-31", 1080.0),
        log("at", ANCHOR, 1080.0),
        log("under", "2026-01-01", 1079.75),
    ]
    logs += [
        log("under", usage_date, 500.0) for usage_date in ("2025-12-31", "2026-02-01")
    ]
    source = make_tables(
        **make_full_year_customers("at", "under"), daily_usage_logs=logs
    )
    assert rows(detectors.detect_month1_burn(spark, source)) == [
        ("at", 1200, 1080, 2160, 0.9, 0.5)
    ]


def test_detect_fading_activation(spark, make_tables):
    prior_and_recent_credits = {
        "fading": (125.0, 25.0),
        "keeping pace": (100.0, 50.0),
        "already lost": (100.0, 25.0),
    }
    logs = [
        log(key, days_before_anchor(30 - offset), credits)
        for key, pair in prior_and_recent_credits.items()
        for offset, credits in enumerate(pair)
    ]
    source = make_tables(
        **make_full_year_customers(*prior_and_recent_credits), daily_usage_logs=logs
    )
    assert rows(detectors.detect_fading_activation(spark, source)) == [
        ("fading", None, 1000, 50, 25)
    ]


def test_detect_usage_outliers(spark, make_tables):
    # The median is 10 and the median absolute deviation (MAD) is 1, so values outside 10 +/- 5.19 are outliers.
    daily_credits = [9.0] * 8 + [11.0] * 8 + [15.0, 15.25, 5.0, 4.75]
    series = {
        "A": daily_credits,
        "one day short": daily_credits[1:],
        "flat": [10.0] * 19 + [99.0],
    }
    logs = [
        log(key, days_before_anchor(age), credits)
        for key in series
        for age, credits in enumerate(series[key])
    ]
    source = make_tables(accounts=list(map(account, series)), daily_usage_logs=logs)
    assert rows(detectors.detect_usage_outliers(spark, source)) == [
        ("A", days_before_anchor(19), 4.75, 10, 1, pytest.approx(-3.541125)),
        ("A", days_before_anchor(17), 15.25, 10, 1, pytest.approx(3.541125)),
    ]


def test_intervention_effect(spark, make_tables):
    credits_by_offset = {-31: 500.0, -30: 8.0, 0: 500.0, 1: 4.0, 30: 6.0}
    logs = [
        log("A", days_before_anchor(-offset), credits)
        for offset, credits in credits_by_offset.items()
    ]
    actions = [
        (1, "A", "Call", datetime(2026, 12, 31, 23)),
        (2, "B", "Call", datetime(2027, 1, 1)),
    ]
    actions.append((3, "unknown", "Call", datetime(2026, 6, 1)))
    source = make_tables(
        accounts=[account("A"), account("B")],
        daily_usage_logs=logs,
        agent_actions=actions,
    )
    assert rows(intervention_effect(spark, source)) == [
        (1, "A", "Call", ANCHOR, 8, 10, 25, True),
        (2, "B", "Call", day("2027-01-01"), 0, 0, None, False),
    ]
