"""Tests that streams match the batch result regardless of micro-batch boundaries, restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from revpulse.jobs import JOBS
from revpulse.sources.releases import get_current_release
from revpulse.sources.stored import read_stored
from revpulse.streaming.alerts import stream_interventions, stream_overage_alerts
from revpulse.streaming.usage_tables import stream_daily_usage, stream_late_logs
from tests.comparison import rows
from tests.datasets import ANCHOR, account, generate_edge_case_rows, contract, day, log
from tests.feeds import USAGE_TABLE, add_feed_file

# (stream name, source table, number of tables written per micro-batch)
STREAMS = [
    ("stream_daily_usage", USAGE_TABLE, 1),
    ("stream_rolling_30d", USAGE_TABLE, 1),
    ("stream_dedup_logs", USAGE_TABLE, 1),
    ("stream_quarantine", USAGE_TABLE, 2),
    ("stream_late_logs", USAGE_TABLE, 2),
    ("stream_interventions", USAGE_TABLE, 1),
    ("stream_overage_alerts", USAGE_TABLE, 2),
    ("stream_latest_pulse", "account_health", 1),
    ("stream_contracted_arr", "contract_changes", 3),
]


@pytest.fixture
def one_account(make_tables):
    contracts = [contract("C", "A", "2026-01-01", ANCHOR, credits=100)]
    return make_tables(
        accounts=[account("A")], contracts=contracts, daily_usage_logs=None
    )


def test_running_stream_picks_up_new_files(spark, one_account, output):
    add_feed_file(one_account, USAGE_TABLE, [log("A", ANCHOR, 1.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_usage,
            spark,
            one_account,
            output=output,
            every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_feed_file(one_account, USAGE_TABLE, [log("A", ANCHOR, 2.0)])
            # The first call may return based on a file listing taken just before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert rows(future.result(), "logs", "credits") == [(2, 3.0)]


def test_micro_batch_writes_only_changed_dates(spark, one_account, output):
    add_feed_file(
        one_account,
        USAGE_TABLE,
        [
            log("A", usage_date, 1.0)
            for usage_date in ("2026-01-01", "2026-01-02", "2026-05-01")
        ],
    )
    stream_daily_usage(spark, one_account, output=output)
    add_feed_file(
        one_account, USAGE_TABLE, [log("A", "2026-01-02", 2.0, delay_days=300)]
    )
    assert stream_daily_usage(spark, one_account, output=output).count() == 3
    written_df = spark.read.parquet(get_current_release(spark, output).folder)
    assert rows(written_df, "date", "logs", "credits") == [(day("2026-01-02"), 2, 3.0)]


def test_alert_is_updated_retracted_and_reopened(spark, one_account, output):
    flags = []
    for credits in (None, 30.0, 120.0, -1.0):
        add_feed_file(
            one_account, USAGE_TABLE, [log("A", ANCHOR, credits)] if credits else []
        )
        flags.append(
            rows(stream_interventions(spark, one_account, output=output), "flag")
        )
    assert flags == [
        [("Shelfware",)],
        [("Severe Under-utilization",)],
        [],
        [("Stalled Adoption",)],
    ]


def test_late_logs_backdate_then_retract_overage_alert(spark, one_account, output):
    alerts = []
    for usage_date, credits in [
        ("2026-03-20", 120.0),
        ("2026-03-10", 120.0),
        ("2026-03-01", -121.0),
    ]:
        add_feed_file(one_account, USAGE_TABLE, [log("A", usage_date, credits)])
        alerts.append(
            rows(
                stream_overage_alerts(spark, one_account, output=output),
                "crossed_on",
                "month_credits",
            )
        )
    assert alerts == [[(day("2026-03-20"), 120)], [(day("2026-03-10"), 240)], []]


def test_late_logs_are_routed_to_separate_table(spark, one_account, output):
    on_time, late = (log("A", ANCHOR, 1.0, delay_days) for delay_days in (1, 2))
    add_feed_file(one_account, USAGE_TABLE, [on_time, late])
    stream_late_logs(spark, one_account, output=output)
    assert rows(read_stored(spark, f"{output}/late_logs")) == [late]
