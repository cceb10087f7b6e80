"""Streaming jobs that incrementally update tables from the usage feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from revpulse.functions.amounts import credit_total
from revpulse.functions.dates import reported_after_close, reporting_delay
from revpulse.operators.checks import CLEAN_SIDE, QUARANTINED_SIDE, with_side
from revpulse.operators.frames import union_by_name
from revpulse.operators.usage import daily_usage, sliding_windows
from revpulse.sources.formats import run_writes_concurrently
from revpulse.sources.schemas import LOG_COLUMNS
from revpulse.sources.scratch import cached, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, resolve_tables
from revpulse.streaming.feeds import (
    read_feed,
    read_timed_usage,
    run_stream,
    staged_batch,
)
from revpulse.streaming.new_logs import (
    HORIZON_DAYS,
    NewLogsBatch,
    get_backlog_max_event_time,
    run_deduplicated_stream,
)
from revpulse.streaming.totals import (
    MONTH,
    upsert_totals,
    append_days,
    open_monthly_table,
    with_month,
)
from revpulse.vocabulary import CREDITS


def stream_daily_usage(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain log counts and credit totals per account id and day. Late logs update their usage date's totals."""
    folder = resolve_output_folder(spark, output, "daily-usage")
    daily_table = open_monthly_table(spark, folder, key=["account_id", "date"])

    def on_batch(logs: DataFrame, batch_id: int) -> None:
        upsert_totals(daily_table, with_month(daily_usage(logs)), batch_id)

    run_stream(
        _read_usage_feed(spark, source, files_per_batch), folder, on_batch, every
    )
    return daily_table.read().drop(MONTH)


def stream_rolling_30d(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain log counts and credit totals per account id for every non-empty 30-day sliding window."""
    folder = resolve_output_folder(spark, output, "rolling-usage")
    window_table = open_monthly_table(spark, folder, key=["account_id", "window_end"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with staged_batch(batch) as logs:
            upsert_totals(
                window_table,
                with_month(sliding_windows(daily_usage(logs), 30), "window_end"),
                batch_id,
            )

    feed = _read_usage_feed(spark, source, files_per_batch).select(
        "account_id", "date", CREDITS
    )
    run_stream(feed, folder, on_batch, every)
    return window_table.read().drop(MONTH)


def stream_dedup_logs(
    spark: SparkSession,
    source: Source,
    *,
    horizon_days: int = HORIZON_DAYS,
    max_delay_days: int | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once feed into a table, no matter how late a duplicate arrives.

    Logs within ``horizon_days`` of the max event time are deduplicated in Spark's state, without reading the table.
    Older rows are looked up in the stored logs for their dates. ``read_batch_counts`` accounts for every row.
    A log reported over ``max_delay_days`` after its date is also looked up, and does not advance the max event time.
    """
    folder = resolve_output_folder(spark, output, "distinct-logs")
    log_table = open_monthly_table(spark, folder)

    def on_batch(batch: NewLogsBatch) -> None:
        batch.record()
        append_days(log_table, batch.logs.select(*LOG_COLUMNS), batch.batch_id)

    tables = resolve_tables(spark, source)
    feed = read_timed_usage(tables, files_per_batch, max_delay_days)
    max_event_time = get_backlog_max_event_time(tables, max_delay_days)
    run_deduplicated_stream(
        feed,
        folder,
        log_table,
        on_batch,
        horizon_days,
        every,
        max_delay_days,
        max_event_time,
    )
    return log_table.read().drop(MONTH)


def stream_quarantine(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming logs to ``<output>/clean`` or, if their account is unknown, to ``<output>/quarantined``."""
    folder = resolve_output_folder(spark, output, "usage-routing")
    accounts = resolve_tables(spark, source).accounts
    sinks = {
        side: StoredTable(spark, f"{folder}/{side}")
        for side in (CLEAN_SIDE, QUARANTINED_SIDE)
    }

    def on_batch(logs: DataFrame, batch_id: int) -> None:
        with cached(with_side(logs, accounts)) as labeled:
            appends = [
                partial(
                    sinks[side].append, labeled.filter(labeled.side == side), batch_id
                )
                for side in sinks
            ]
            run_writes_concurrently(spark, appends)

    run_stream(
        _read_usage_feed(spark, source, files_per_batch), folder, on_batch, every
    )
    return union_by_name(*(table.read() for table in sinks.values())).select(
        "side", *LOG_COLUMNS
    )


def stream_late_logs(
    spark: SparkSession,
    source: Source,
    *,
    wait_days: int = 1,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain on-time and late totals per usage day, where a day closes ``wait_days`` after it ends.

    Totals are written to ``<output>/days`` and late logs to ``<output>/late_logs``. Lateness is based
    on each log's own timestamp rather than a watermark, so replays are deterministic.
    """
    folder = resolve_output_folder(spark, output, "late-logs")
    daily_table = StoredTable(spark, f"{folder}/days", key=["date"])
    late_table = StoredTable(spark, f"{folder}/late_logs")
    is_late = reported_after_close(col("date"), wait_days)

    def on_batch(logs: DataFrame, batch_id: int) -> None:
        increments = logs.groupBy("date").agg(
            count_if(~is_late).alias("on_time_logs"),
            count_if(is_late).alias("late_logs"),
            credit_total(where=~is_late).alias("on_time_credits"),
            credit_total(where=is_late).alias("late_credits"),
            F.max(reporting_delay(col("date"))).alias("max_delay_days"),
        )
        upsert_totals(daily_table, increments, batch_id, maxima=["max_delay_days"])
        late_table.append(logs.filter(is_late), batch_id)

    feed = read_timed_usage(resolve_tables(spark, source), files_per_batch)
    run_stream(feed.filter(col("date").isNotNull()), folder, on_batch, every)
    return daily_table.read()


def _read_usage_feed(
    spark: SparkSession, source: Source, files_per_batch: int | None
) -> DataFrame:
    return read_feed(resolve_tables(spark, source), "daily_usage_logs", files_per_batch)
