"""Tests that activation and other thresholds have no floating-point error for credits with up to two decimals."""

import random
from datetime import timedelta

from revpulse.plans.contracts import contract_burn_down
from revpulse.plans.daily_revenue import daily_activated_arr
from revpulse.plans.dashboard import snapshot_master
from revpulse.plans.pulse import reported_vs_measured_credits
from revpulse.plans.retention import time_to_activation
from revpulse.plans.usage import monthly_usage, rolling_usage
from revpulse.streaming.alerts import stream_overage_alerts
from revpulse.streaming.usage_tables import stream_rolling_30d
from tests.comparison import rows
from tests.datasets import ANCHOR, account, days_before_anchor, contract, day, log
from tests.feeds import USAGE_TABLE, add_feed_file


def test_credits_leaving_window_cause_no_rounding_error(spark, make_tables):
    source = make_tables(
        accounts=[account("A")],
        contracts=[contract("C", "A", "2026-06-01", ANCHOR)],
        daily_usage_logs=[
            log("A", "2026-01-10", 100.1),
            log("A", "2026-01-11", 200.2),
            log("A", "2026-12-01", 150.0),
        ],
    )
    assert rows(
        daily_activated_arr(spark, source), "date", "activated_arr", "risk_arr"
    )[-1] == (ANCHOR, 1000, 0)
    assert rows(time_to_activation(spark, source), "activated_on") == [
        (day("2026-12-01"),)
    ]


def test_daily_series_matches_snapshot_at_and_just_below_activation_threshold(
    spark, make_tables
):
    rng, logs = random.Random(0), []
    for i in range(200):
        split_points = [0, *sorted(rng.sample(range(1, 14_999), 11)), 15_000 - i % 2]
        for low, high in zip(split_points, split_points[1:], strict=False):
            usage_date = days_before_anchor(rng.randrange(90))
            logs.append(log(f"A{i}", usage_date, (high - low) / 100))
            logs.append(
                log(f"A{i}", usage_date - timedelta(days=200), rng.randrange(9999) / 10)
            )
    account_ids = [f"A{i}" for i in range(200)]
    contracts = [contract(key, key, "2026-01-01", ANCHOR) for key in account_ids]
    source = make_tables(
        accounts=[account(key) for key in account_ids],
        contracts=contracts,
        daily_usage_logs=logs,
    )
    activated_df = snapshot_master(spark, source).filter(
        "activation_status = 'Activated'"
    )
    assert rows(activated_df, "account_id") == sorted(
        (key,) for key in account_ids[::2]
    )
    assert rows(daily_activated_arr(spark, source), "date", "unactivated_accounts")[
        -1
    ] == (ANCHOR, 100)


def test_usage_at_overage_threshold_triggers_alert_for_any_quota(spark, make_tables):
    quotas = {f"A{credits}": credits for credits in range(1, 101)}
    source = make_tables(
        accounts=list(map(account, quotas)),
        contracts=[
            contract(key, key, "2026-01-01", ANCHOR, credits=credits)
            for key, credits in quotas.items()
        ],
        daily_usage_logs=[
            log(key, days_before_anchor(i), quotas[key] * 48 / 1000)
            for key in quotas
            for i in range(25)
        ],
    )
    assert rows(stream_overage_alerts(spark, source), "crossed_on") == [(ANCHOR,)] * 100


def test_contract_is_exhausted_when_usage_equals_included_credits(spark, make_tables):
    logs = [log("A", days_before_anchor(days_ago), 1.2) for days_ago in range(10)]
    source = make_tables(
        contracts=[contract("C", "A", "2026-01-01", ANCHOR, credits=1)],
        daily_usage_logs=logs,
    )
    assert rows(contract_burn_down(spark, source), "used_credits", "exhausted_on") == [
        (12, ANCHOR)
    ]


def test_offsetting_credits_sum_to_exactly_zero_in_every_window(spark, make_tables):
    credits_by_date = {
        day("2026-04-30"): 0.1,
        day("2026-05-01"): 0.2,
        day("2026-05-02"): -0.3,
    }
    rating = ("Green", "A", max(credits_by_date), 5.0)
    source = make_tables(
        accounts=[account("A")], account_health=[rating], daily_usage_logs=None
    )
    for usage_date, credits in credits_by_date.items():
        add_feed_file(source, USAGE_TABLE, [log("A", usage_date, credits)])
    assert rows(
        reported_vs_measured_credits(spark, source), "measured_credits", "phantom_usage"
    ) == [(0, True)]
    assert rows(rolling_usage(spark, source), "credits_30d") == [(0,), (0.1,), (0.3,)]
    assert rows(monthly_usage(spark, source), "share_of_year") == [(None,), (None,)]
    for files_per_batch in (1, 3):
        windows_df = stream_rolling_30d(spark, source, files_per_batch=files_per_batch)
        assert rows(windows_df.select("credits").distinct()) == [
            (-0.3,),
            (-0.1,),
            (0,),
            (0.1,),
            (0.3,),
        ]
