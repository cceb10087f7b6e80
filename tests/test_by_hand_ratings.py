"""Tests for reports on reps' health ratings, using small datasets with hand-computed expected results."""

import pytest

from revpulse.models.colors import pulse_outlook
from revpulse.plans import detectors, pulse
from tests.comparison import rows
from tests.datasets import (
    ANCHOR,
    account,
    days_before_anchor,
    contract,
    log,
    make_full_year_customers,
)


def rating(
    account_id: str, color: str | None, age_days: int = 0, credits: float | None = None
) -> tuple:
    return color, account_id, days_before_anchor(age_days), credits


@pytest.fixture
def rated_portfolio(make_tables):
    tables = make_full_year_customers(
        "idle", "refunded", "trickle", "busy", "flagged", "tied", "misspelt", "unrated"
    )
    tables["accounts"].append(account("new"))
    tables["contracts"].append(contract("new", "new", days_before_anchor(44), ANCHOR))
    usage = [
        ("idle", 90, 7.0),
        ("refunded", 9, 5.0),
        ("refunded", 2, -5.0),
        ("trickle", 89, 0.25),
        ("busy", 0, 150.0),
    ]
    ratings = [
        *(rating("idle", *args) for args in [("Green", 28), ("Red", -1)]),
        *(rating(key, "Green", 27) for key in ("refunded", "trickle", "new")),
        *(
            rating("flagged", *args)
            for args in [("Green", 14), ("Yellow", 7), ("Green", -1)]
        ),
        *(rating("tied", color) for color in ("Yellow", "Red", None)),
        rating("misspelt", "green"),
        rating("busy", "Red"),
    ]
    logs = [log(key, days_before_anchor(age), credits) for key, age, credits in usage]
    return make_tables(**tables, daily_usage_logs=logs, account_health=ratings)


def test_detect_watermelon(spark, rated_portfolio):
    assert rows(detectors.detect_watermelon(spark, rated_portfolio)) == [
        (
            "idle",
            None,
            1000,
            0,
            "Green",
            days_before_anchor(28),
            days_before_anchor(90),
        ),
        ("new", None, 1000, 0, "Green", days_before_anchor(27), None),
        (
            "refunded",
            None,
            1000,
            0,
            "Green",
            days_before_anchor(27),
            days_before_anchor(9),
        ),
    ]


def test_detect_shelfware_pulse(spark, rated_portfolio):
    assert rows(detectors.detect_shelfware_pulse(spark, rated_portfolio)) == [
        (
            "flagged",
            None,
            1000,
            0,
            "Yellow",
            days_before_anchor(7),
            days_before_anchor(14),
        ),
        ("tied", None, 1000, 0, "Red", ANCHOR, None),
    ]


def test_pulse_vs_system(spark, rated_portfolio):
    assert rows(pulse.pulse_vs_system(spark, rated_portfolio)) == [
        ("Activated", 0, 0, 1, 0, 0, 1),
        ("Onboarding", 1, 0, 0, 0, 0, 1),
        ("Unactivated", 3, 1, 1, 1, 1, 7),
    ]


def test_rep_rating_quality(spark, rated_portfolio):
    # The rating for "idle" is one day past the staleness cutoff, so it counts as the third unrated account.
    assert rows(pulse.rep_rating_quality(spark, rated_portfolio)) == [
        (None, None, None, 8, 3, 2, 1, 2000)
    ]


def test_reported_vs_measured_credits(spark, make_tables):
    source = make_tables(
        accounts=[account("A")],
        account_health=[
            rating("A", "Green", *args)
            for args in [(0, 9.0), (0, 4.0), (3, None), (20, 1.0)]
        ],
        daily_usage_logs=[
            log("A", days_before_anchor(6), 2.0),
            log("A", days_before_anchor(7), 30.0),
        ],
    )
    assert rows(pulse.reported_vs_measured_credits(spark, source)) == [
        ("A", days_before_anchor(20), 1, 0, 1, True),
        ("A", days_before_anchor(3), None, 32, None, False),
        ("A", ANCHOR, 9, 2, 7, False),
    ]


def test_usage_by_pulse_as_of(spark, make_tables):
    source = make_tables(
        accounts=[account("A")],
        account_health=[
            rating("A", "Yellow", 300),
            rating("A", "Red", 10),
            rating("A", "Green", 10),
        ],
        daily_usage_logs=[
            log("A", days_before_anchor(age), credits)
            for age, credits in {301: 1.0, 300: 2.0, 11: 4.0, 10: 8.0}.items()
        ],
    )
    assert rows(pulse.usage_by_pulse_as_of(spark, source)) == [
        ("A", "Green", 1, 8, 0),
        ("A", "Unknown", 1, 1, None),
        ("A", "Yellow", 2, 6, 289),
    ]


def test_pulse_history_runs(spark, make_tables):
    history = [
        ("Green", 70),
        ("Green", 70),
        ("Green", 21),
        ("Red", 21),
        (None, 14),
        ("Green", 0),
    ]
    assert rows(
        pulse.pulse_history_runs(
            spark, make_tables(account_health=[rating("A", *args) for args in history])
        )
    ) == [
        ("A", days_before_anchor(70), days_before_anchor(15), "Green", None, 2),
        ("A", days_before_anchor(14), days_before_anchor(1), "Unknown", "Green", 1),
        ("A", ANCHOR, None, "Green", "Unknown", 1),
    ]


def test_pulse_outlook(spark, make_tables):
    # Green transitions once to Green and once to Red. No Red or Yellow rating has a successor exactly a week later.
    history = [("Yellow", 22), ("Green", 14), ("Green", 7), ("Red", 0), ("Green", -7)]
    source = make_tables(
        accounts=[account("A")], account_health=[rating("A", *args) for args in history]
    )
    outlook_df = pulse_outlook(spark, source)
    assert outlook_df.count() == 9 * 13
    assert rows(
        outlook_df.filter("weeks_ahead = 3 AND probability > 0"),
        "from_color",
        "to_color",
        "probability",
    ) == [
        ("Green", "Green", 0.125),
        ("Green", "Red", 0.875),
        ("Red", "Red", 1),
        ("Yellow", "Yellow", 1),
    ]
