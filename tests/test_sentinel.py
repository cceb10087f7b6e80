"""Tests for the sentinel on hand-computed cases. With a 10-day window, the activation threshold is 50 credits."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from revpulse.policy import ActivationPolicy
from revpulse.sources.stored import read_stored
from revpulse.sources.tables import ParquetTables
from revpulse.streaming import trailing_state
from revpulse.streaming.sentinel import stream_moving_sentinel
from tests.comparison import rows
from tests.datasets import account, contract, log, write_file
from tests.feeds import USAGE_TABLE, add_feed_file

POLICY = ActivationPolicy(window_days=10, grace_days=3)


def date_in_may(day: int) -> date:
    return date(2026, 5, day)


def closing(day: date, early: timedelta = timedelta()) -> tuple:
    """Return a heartbeat log with no account that advances stream time to the cutoff for `day`, minus `early`."""
    return (
        "tick",
        None,
        None,
        None,
        datetime(day.year, day.month, day.day) + timedelta(days=2) - early,
    )


@pytest.fixture
def source(make_tables):
    contracts = [contract("C", "A", "2026-01-01", "2026-12-31", credits=300)]
    return make_tables(
        accounts=[account("A")], contracts=contracts, daily_usage_logs=None
    )


@pytest.fixture
def new_events(spark, configure, source, output):
    """Provide a function that appends logs to the feed, runs the sentinel and returns the newly emitted events."""
    configure("spark.sql.shuffle.partitions", "2")
    tables = ParquetTables(spark, source)
    event_log = []

    def process_batch(*logs: tuple, **options: int) -> list[tuple]:
        add_feed_file(source, USAGE_TABLE, logs)
        events_df = stream_moving_sentinel(
            spark,
            tables,
            first_day=date_in_may(1),
            policy=POLICY,
            output=output,
            **options,
        )
        previous, event_log[:] = list(event_log), rows(
            events_df, "anchor_date", "account_id", "event", "consumption_pct", "flag"
        )
        assert event_log[: len(previous)] == previous
        return event_log[len(previous) :]

    return process_batch


def test_inactive_account_triggers_alert_without_new_usage(spark, output, new_events):
    fractional_logs = [log("A", date_in_may(1), 0.1) for _ in range(200)]
    assert (
        new_events(
            log("A", "2026-04-28", 30.0),
            *fractional_logs,
            closing(date_in_may(8), early=timedelta(microseconds=1)),
        )
        == []
    )
    assert new_events(closing(date_in_may(8))) == [
        (date_in_may(8), "A", "opened", 20, "Severe Under-utilization")
    ]
    assert new_events(closing(date_in_may(20))) == [
        (date_in_may(11), "A", "rerouted", 0, "Shelfware")
    ]
    assert rows(
        read_stored(spark, f"{output}/alerts"), "account_id", "action_text"
    ) == [("A", "Audit Deployment")]
    state_df = spark.read.format("statestore").load(f"{output}/_checkpoint")
    assert rows(state_df, "key.shard") == [
        (None,)
    ], "only the date is left in the state"


def test_late_logs_count_only_for_days_not_yet_evaluated(spark, output, new_events):
    assert new_events(
        log("A", date_in_may(1), 30.0, delay_days=4), closing(date_in_may(5))
    ) == [
        (date_in_may(1), "A", "opened", 0, "Shelfware"),
        (date_in_may(4), "A", "rerouted", 30, "Stalled Adoption"),
    ]
    out_of_order_logs = [log("A", date_in_may(2), 20.0), log("A", "2026-04-25", 999.0)]
    assert new_events(*out_of_order_logs, closing(date_in_may(7))) == [
        (date_in_may(6), "A", "closed", 50, None)
    ]
    assert read_stored(spark, f"{output}/alerts").isEmpty()


def test_rating_account_and_contract_updates_apply_from_next_day(source, new_events):
    def overwrite_table(name: str, *records: tuple) -> None:
        write_file(Path(source, f"{name}.parquet"), name, records)

    assert new_events(closing(date_in_may(2))) == [
        (date_in_may(1), "A", "opened", 0, "Shelfware")
    ]
    overwrite_table(
        "account_health",
        ("Green", "A", date(2026, 4, 1), None),
        (None, "A", date_in_may(4), None),
    )
    assert new_events(closing(date_in_may(4))) == [
        (date_in_may(3), "A", "rerouted", 0, "Critical Data Discrepancy"),
        (date_in_may(4), "A", "rerouted", 0, "Shelfware"),
    ]
    overwrite_table("accounts", account("B"))
    overwrite_table(
        "contracts",
        contract("C", "A", date_in_may(1), date_in_may(31)),
        contract("D", "B", date_in_may(3), date_in_may(7)),
    )
    assert new_events(closing(date_in_may(9))) == [
        (date_in_may(5), "A", "closed", None, None),
        (date_in_may(6), "B", "opened", 0, "Shelfware"),
        (date_in_may(8), "B", "closed", None, None),
    ]


def test_log_with_far_future_timestamp_counts_without_advancing_stream_time(new_events):
    future_log = log("A", date_in_may(1), 20.0, delay_days=26_000)
    assert new_events(
        future_log, log("A", date_in_may(2), 10.0), max_delay_days=60
    ) == [(date_in_may(1), "A", "opened", 20, "Severe Under-utilization")]
    assert new_events(log("A", date_in_may(3), 0.0), max_delay_days=60) == [
        (date_in_may(2), "A", "rerouted", 30, "Stalled Adoption")
    ]


def test_sharding_bounds_state_rows_and_isolates_account_credits(
    spark, output, new_events, monkeypatch
):
    monkeypatch.setattr(trailing_state, "SHARDS", 4)
    other_logs = [log(f"other {i}", date_in_may(1 + i % 3), 1e18) for i in range(300)]
    assert new_events(
        *other_logs, log("A", date_in_may(1), 30.0), closing(date_in_may(5))
    ) == [(date_in_may(1), "A", "opened", 30, "Stalled Adoption")]
    state_df = spark.read.format("statestore").load(f"{output}/_checkpoint")
    assert rows(state_df, "key.shard") == [(None,), (0,), (1,), (2,), (3,)]
    assert new_events(closing(date_in_may(11))) == [
        (date_in_may(11), "A", "rerouted", 0, "Shelfware")
    ]
