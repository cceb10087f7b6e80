"""Tests that watermarked streams evict state and close days while counting every log exactly once."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from revpulse.errors import SchemaMismatchError
from revpulse.jobs import JOBS
from revpulse.sources.stored import StoredTable, read_stored
from revpulse.sources.tables import CatalogTables, ParquetTables
from revpulse.streaming.accounting import read_batch_counts
from revpulse.streaming.ledger import stream_closed_days, stream_usage_ledger
from revpulse.streaming.totals import (
    append_days,
    open_monthly_table,
    read_matching_dates,
)
from revpulse.streaming.usage_tables import stream_dedup_logs
from tests.comparison import assert_matches_reference_sql, get_physical_plan, rows
from tests.datasets import generate_edge_case_rows, day, log
from tests.feeds import USAGE_TABLE, crash_before_batch_commit, add_feed_file

# Streams that assume ordered input, mapped to the number of commit files that publish one micro-batch.
ORDERED_STREAMS = {
    "stream_closed_days": 1,
    "stream_usage_ledger": 5,
    "stream_moving_sentinel": 3,
}


def date_in_may(day_of_month: int) -> date:
    return date(2026, 5, day_of_month)


@pytest.fixture
def source(make_tables):
    return make_tables(daily_usage_logs=None)


@pytest.fixture(autouse=True)
def few_tasks_in_another_time_zone(configure):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.session.timeZone", "America/Los_Angeles")


def get_nonempty_batch_counts(spark, output, *columns: str) -> list[tuple]:
    counts = read_batch_counts(spark, output).orderBy("batch_id").collect()
    assert all(batch.balanced for batch in counts)
    return [
        tuple(batch[name] for name in columns) for batch in counts if batch.rows_read
    ]


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_ordered_micro_batches_match_batch_result_after_crashes(
    spark, make_tables, output, stop_before_publishing, name
):
    tables = generate_edge_case_rows(seed=2)
    logs = sorted(tables[USAGE_TABLE], key=lambda row: row[-1])
    source = make_tables(**{**tables, USAGE_TABLE: None})
    Path(source, f"{USAGE_TABLE}.parquet").mkdir()
    assert JOBS[name](spark, source, output=output).isEmpty()
    add_feed_file(source, USAGE_TABLE, logs[:700])
    initial_rows = rows(JOBS[name](spark, source, output=output))

    add_feed_file(source, USAGE_TABLE, logs[700:1200])
    add_feed_file(source, USAGE_TABLE, logs[1200:])
    stop_before_publishing(skip=ORDERED_STREAMS[name] - 1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        JOBS[name](spark, source, output=output, files_per_batch=1)
    with crash_before_batch_commit(), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        JOBS[name](spark, source, output=output, files_per_batch=1)
    result = JOBS[name](spark, source, output=output, files_per_batch=1)
    assert_matches_reference_sql(result, name, source)
    assert {row for row in initial_rows if row[2] != "correction"} < set(rows(result))


def test_deduplicates_within_watermark_without_reading_table(
    spark, source, output, monkeypatch
):
    old_logs = [log("A", "2026-01-10", 1.0) for _ in range(50)]
    recent_log = log("A", date_in_may(1), 1.0)
    add_feed_file(source, USAGE_TABLE, [*old_logs, recent_log, recent_log])
    stream_dedup_logs(spark, source, output=output)

    read_calls, original_read = [], StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda table, months=None: read_calls.append(months)
        or original_read(table, months),
    )
    add_feed_file(source, USAGE_TABLE, [recent_log, log("A", date_in_may(2), 1.0)])
    assert stream_dedup_logs(spark, source, output=output).count() == 52
    assert read_calls == [None], "only the result is read"

    # A longer horizon must not move the watermark back to event times whose state was already evicted.
    late_log = log("A", "2026-01-11", 1.0)
    no_timestamp_log = ("no time", "A", None, 1.0, None)
    add_feed_file(
        source,
        USAGE_TABLE,
        [old_logs[0], late_log, late_log, recent_log, no_timestamp_log],
    )
    assert (
        stream_dedup_logs(spark, source, output=output, horizon_days=365).count() == 54
    )
    assert read_calls == [None, {"2026-01-01", None}, None]

    columns = (
        "input_rows",
        "accepted",
        "diverted",
        "dropped_by_watermark",
        "copies",
        "state_rows",
    )
    batch_counts = get_nonempty_batch_counts(spark, output, *columns)
    # Each log ID has two state rows: one for per-task deduplication and one for global deduplication.
    assert batch_counts == [
        (52, 52, 0, 0, 1, 2 * 51),
        (2, 2, 0, 0, 1, 2 * 2),
        (5, 1, 4, 3, 3, 2 * 2),
    ]


def test_hot_key_duplicates_are_distributed_across_partitions(
    spark, source, output, configure
):
    configure("spark.sql.shuffle.partitions", "4")
    configure("spark.sql.files.openCostInBytes", "1g")
    hot_key_log = log("A", date_in_may(1), 1.0)
    for _ in range(32):
        add_feed_file(
            source, USAGE_TABLE, [hot_key_log] * 500 + [log("B", date_in_may(1), 1.0)]
        )
    assert stream_dedup_logs(spark, source, output=output).count() == 33
    assert get_nonempty_batch_counts(
        spark, output, "rows_read", "diverted", "copies"
    ) == [(16_032, 0, 15_999)]

    task_state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{output}/_checkpoint")
    )
    partition_sizes = rows(
        task_state_df.filter(col("key.log_id") == hot_key_log[0])
        .groupBy("partition_id")
        .count(),
        "count",
    )
    assert sum(size for (size,) in partition_sizes) == 32
    assert max(partition_sizes) < (24,)


@pytest.mark.parametrize("days_of_history", [40, 400])
def test_date_lookup_prunes_files_regardless_of_history_size(
    spark, configure, output, days_of_history
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    table = open_monthly_table(spark, output)
    usage_date = date_sub(lit(date_in_may(31)), (col("id") / 100).cast("int"))
    append_days(
        table,
        spark.range(100 * days_of_history, numPartitions=1).withColumn(
            "date", usage_date
        ),
        0,
    )
    matched_df = read_matching_dates(
        table, spark.range(1).select(lit(date_in_may(5)).alias("date"))
    )
    assert (matched_df.count(), len(matched_df.inputFiles())) == (100, 1)
    assert "EqualTo(date,2026-05-05)" in get_physical_plan(matched_df)


def test_day_closes_once_and_late_logs_emit_corrections(spark, source, output):
    def ingest_and_read_entries(*logs: tuple) -> list[tuple]:
        add_feed_file(source, USAGE_TABLE, logs)
        stream_closed_days(spark, source, output=output)
        return rows(
            read_stored(spark, f"{output}/entries"),
            "date",
            "entry_type",
            "logs",
            "credits",
        )

    future_entry = (day("2099-01-01"), "correction", 1, 7)
    assert ingest_and_read_entries(
        log("A", date_in_may(1), 0.1),
        log("A", date_in_may(2), 1.0),
        log("A", future_entry[0], 7.0, -26_000),
    ) == [future_entry]
    close_entry = (date_in_may(1), "close", 2, 0.3)
    assert ingest_and_read_entries(
        log("A", date_in_may(1), 0.2), log("A", date_in_may(3), 1.0)
    ) == [close_entry, future_entry]
    reported_on_time = log("A", date_in_may(1), 4.0)
    reported_late = log("A", date_in_may(1), 5.0, delay_days=3)
    assert ingest_and_read_entries(reported_on_time, reported_late) == [
        close_entry,
        (date_in_may(1), "correction", 2, 9),
        future_entry,
    ]
    columns = ("input_rows", "accepted", "diverted", "dropped_by_watermark")
    assert get_nonempty_batch_counts(spark, output, *columns) == [
        (3, 2, 1, 0),
        (2, 2, 0, 0),
        (2, 0, 2, 1),
    ]


def test_closed_days_and_corrections_reconcile_for_out_of_order_logs(
    spark, make_tables, source, output
):
    logs = [*generate_edge_case_rows(seed=3)[USAGE_TABLE], log("A", "1969-12-30", 1.0)]
    sorted_logs = sorted(logs[200:], key=lambda row: row[2] or date.min)
    for i in range(4):
        add_feed_file(
            source, USAGE_TABLE, sorted_logs[i * 400 : i * 400 + 400] + logs[i:200:4]
        )
    add_feed_file(
        source,
        USAGE_TABLE,
        [*sorted_logs[1600:], log("closes all earlier days", "2030-01-01", 0.0)],
    )
    entries = stream_closed_days(spark, source, output=output, files_per_batch=1)
    daily_totals = entries.groupBy("account_id", "date").agg(
        *(F.sum(name).alias(name) for name in ("logs", "credits"))
    )
    assert_matches_reference_sql(
        daily_totals, "stream_daily_usage", make_tables(daily_usage_logs=logs)
    )
    assert max(get_nonempty_batch_counts(spark, output, "dropped_by_watermark")) > (0,)


def test_ledger_posts_when_due_and_reconciles_row_counts(spark, source, output):
    def ingest_and_read_ledger(*logs: tuple) -> list[tuple]:
        add_feed_file(source, USAGE_TABLE, logs)
        return rows(
            stream_usage_ledger(spark, source, output=output, horizon_days=1).drop(
                "account_id"
            )
        )

    close_time = datetime(2026, 5, 3)
    first_log = log("A", date_in_may(1), 0.1)
    assert (
        ingest_and_read_ledger(
            first_log,
            first_log,
            (
                "just in time",
                "A",
                date_in_may(1),
                0.2,
                close_time - timedelta(microseconds=1),
            ),
        )
        == []
    )
    expected = [(date_in_may(1), date_in_may(3), "close", 2, 0.3, 0.3)]
    assert (
        ingest_and_read_ledger(("just late", "A", date_in_may(1), -0.3, close_time))
        == expected
    )
    expected.append((date_in_may(1), date_in_may(4), "correction", 1, -0.3, 0))
    assert (
        ingest_and_read_ledger(
            log(None, date_in_may(8), 9.0), ("undated", "A", None, 9.0, close_time)
        )
        == expected
    )
    expected.append((date_in_may(1), date_in_may(10), "correction", 1, 5, 5))
    assert (
        ingest_and_read_ledger(
            first_log, log("A", date_in_may(1), 5.0), log("A", date_in_may(9), None)
        )
        == expected
    )

    assert rows(
        read_stored(spark, f"{output}/pending"), "date", "posted_on", "logs"
    ) == [(date_in_may(9), date_in_may(11), 1)]
    assert rows(read_stored(spark, f"{output}/set_aside"), "reason") == [
        ("no_account",),
        ("no_date",),
    ]
    batch_counts = get_nonempty_batch_counts(
        spark,
        output,
        "rows_read",
        "copies",
        "set_aside_logs",
        "on_time_logs",
        "late_logs",
    )
    assert batch_counts == [
        (3, 1, 0, 2, 0),
        (1, 0, 0, 0, 1),
        (2, 0, 2, 0, 0),
        (3, 1, 0, 1, 1),
    ]


def test_log_with_far_future_timestamp_counts_once_without_early_posting(
    spark, source, output
):
    def ingest_and_read_ledger(*logs: tuple, **options: int) -> list[tuple]:
        add_feed_file(source, USAGE_TABLE, logs)
        return rows(
            stream_usage_ledger(spark, source, output=output, **options),
            "date",
            "entry_type",
            "credits",
        )

    future_log = log("A", date_in_may(1), 7.0, delay_days=26_000)
    assert (
        ingest_and_read_ledger(
            log("A", date_in_may(1), 1.0), future_log, future_log, max_delay_days=60
        )
        == []
    )
    expected = [(date_in_may(1), "close", 10)]
    assert (
        ingest_and_read_ledger(
            log("A", date_in_may(1), 2.0),
            future_log,
            log("A", date_in_may(2), 4.0),
            max_delay_days=60,
        )
        == expected
    )
    # Without max_delay_days, the duplicate advances event time but is still deduplicated.
    assert ingest_and_read_ledger(future_log) == [
        *expected,
        (date_in_may(2), "close", 4),
    ]
    assert get_nonempty_batch_counts(
        spark, output, "accepted", "diverted", "copies"
    ) == [(1, 2, 1), (2, 1, 1), (0, 1, 1)]


def test_missing_reported_at_column_raises_with_table_name(spark, empty, output):
    ParquetTables(spark, empty).usage.drop("reported_at").write.saveAsTable(
        "untimed_logs", path=output
    )
    with pytest.raises(
        SchemaMismatchError, match="default.untimed_logs has no column reported_at"
    ):
        stream_usage_ledger(
            spark, CatalogTables(spark, "default", {USAGE_TABLE: "untimed_logs"})
        )
