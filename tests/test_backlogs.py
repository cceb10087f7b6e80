"""Tests for backlog processing, which uses evenly sized tasks and bypasses Spark's state store."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from revpulse.sources.scratch import staged
from revpulse.sources.stored import read_stored
from revpulse.streaming.accounting import read_batch_counts
from revpulse.streaming.ledger import stream_closed_days, stream_usage_ledger
from revpulse.streaming.usage_tables import stream_dedup_logs, stream_rolling_30d
from tests.comparison import assert_matches_reference_sql, rows
from tests.datasets import log
from tests.feeds import USAGE_TABLE, crash_before_batch_commit, add_feed_file

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def source(make_tables, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return make_tables(daily_usage_logs=None)


def make_daily_logs(days: int, account_id: str = "A") -> list[tuple]:
    return [
        log(account_id, date(2026, 1, 1) + timedelta(days=offset), 1.0)
        for offset in range(days)
    ]


def get_max_state_rows(spark, output) -> int:
    batch_counts = read_batch_counts(spark, output).collect()
    assert all(batch.balanced for batch in batch_counts)
    return max(batch.state_rows or 0 for batch in batch_counts)


def test_only_latest_backlog_ids_enter_state_store(spark, source, output):
    logs = make_daily_logs(101)
    add_feed_file(source, USAGE_TABLE, logs[1:100] * 2)
    assert stream_dedup_logs(spark, source, output=output).count() == 99
    assert get_max_state_rows(spark, output) == 2 * 3

    add_feed_file(source, USAGE_TABLE, logs)
    with crash_before_batch_commit(), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        stream_dedup_logs(spark, source, output=output)
    add_feed_file(source, USAGE_TABLE, logs)
    result_df = stream_dedup_logs(spark, source, output=output, horizon_days=365)
    assert assert_matches_reference_sql(result_df, "stream_dedup_logs", source) == 101


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(10)) as staged_df:
        paths = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 10
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_backlog_days_are_closed_exactly_once_and_bypass_state_store(
    spark, source, output
):
    logs = make_daily_logs(100)
    add_feed_file(source, USAGE_TABLE, logs[:50])
    add_feed_file(source, USAGE_TABLE, logs[49:])
    with crash_before_batch_commit(), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        stream_closed_days(spark, source, output=output, files_per_batch=1)
    assert_matches_reference_sql(
        stream_closed_days(spark, source, output=output), "stream_closed_days", source
    )
    assert get_max_state_rows(spark, output) == 2

    add_feed_file(source, USAGE_TABLE, [logs[0], make_daily_logs(101)[-1]])
    stream_closed_days(spark, source, output=output)
    entry_counts_df = (
        read_stored(spark, f"{output}/entries").groupBy("entry_type", "logs").count()
    )
    assert rows(entry_counts_df) == [
        ("close", 1, 98),
        ("close", 2, 1),
        ("correction", 1, 1),
    ]
