"""Append-only usage ledgers: each day is posted once when it closes, and late data is posted as corrections."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_seconds,
    unix_date,
    when,
    window,
)

from revpulse.functions.amounts import credit_total
from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import SECONDS_PER_DAY, reporting_delay
from revpulse.operators.frames import union_by_name
from revpulse.operators.timeline import cumulative_rows
from revpulse.operators.usage import daily_usage, drop_null_keys
from revpulse.sources import files
from revpulse.sources.formats import run_writes_concurrently
from revpulse.sources.scratch import resolve_output_folder, staged
from revpulse.sources.sizes import spread
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.streaming.accounting import (
    BatchMetadataStore,
    observe_input_rows,
    run_stream_with_metrics,
)
from revpulse.streaming.feeds import greatest_in_backlog, read_timed_usage, staged_batch
from revpulse.streaming.new_logs import (
    HORIZON_DAYS,
    NewLogsBatch,
    get_backlog_max_event_time,
    run_deduplicated_stream,
)
from revpulse.streaming.totals import (
    MONTH,
    append_days,
    open_monthly_table,
    read_matching_dates,
)
from revpulse.vocabulary import CREDITS

# Ledger entry types.
CLOSE = "close"
CORRECTION = "correction"

_ACCOUNT_DAY_KEYS = ["account_id", "date"]
_ENTRY_KEYS = [*_ACCOUNT_DAY_KEYS, "posted_on", "entry_type"]


def stream_usage_ledger(
    spark: SparkSession,
    source: Source,
    *,
    wait_days: int = 1,
    horizon_days: int = HORIZON_DAYS,
    max_delay_days: int | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an append-only ledger of closed days and daily corrections that counts each log exactly once.

    A day closes ``wait_days`` after it ends, and a log reported after that is posted as a correction the next day.
    Entries stay in ``<output>/pending`` until the feed's event time (its maximum ``reported_at``) reaches their posting
    date. Rows in ``<output>/ledger`` are immutable, so a log that arrives after its posting was due goes into the next
    correction. Logs without an account or date are quarantined in ``<output>/set_aside`` with a reason.
    A log reported more than ``max_delay_days`` after its date does not advance event time and is posted on arrival.

    Logs are deduplicated as in ``stream_dedup_logs``. ``read_batch_counts`` reconciles the rows read against the sum
    of duplicate, quarantined, on-time and late logs.
    """
    folder = resolve_output_folder(spark, output, "usage-ledger")
    ledger = open_monthly_table(spark, f"{folder}/ledger")
    seen = open_monthly_table(spark, f"{folder}/log_ids")
    pending = StoredTable(spark, f"{folder}/pending")
    quarantine = StoredTable(spark, f"{folder}/set_aside")
    quarantine_reason = case_when(
        [(isnull("account_id"), "no_account"), (isnull("date"), "no_date")]
    )

    def on_batch(batch: NewLogsBatch) -> None:
        logs = _with_posting_columns(
            batch.logs, wait_days, _epoch_seconds_to_date(batch.previous_clock)
        )
        entry_type = when(quarantine_reason.isNull(), col("entry_type"))
        count_conditions = {
            "set_aside_logs": entry_type.isNull(),
            "on_time_logs": entry_type == CLOSE,
            "late_logs": entry_type == CORRECTION,
        }
        counts = logs.agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        ).first()
        batch.record(**counts.asDict())
        if ledger.exists() and not any(counts) and batch.clock == batch.previous_clock:
            return

        new_entries = (
            drop_null_keys(logs)
            .groupBy(*_ENTRY_KEYS)
            .agg(count("*").alias("logs"), credit_total().alias("credits"))
        )
        unposted = (
            _aggregate_entries(union_by_name(new_entries, pending.read()), _ENTRY_KEYS)
            if pending.exists()
            else new_entries
        )
        is_due = fill_null(
            col("posted_on") <= _epoch_seconds_to_date(batch.clock), False
        )
        with staged(unposted) as entries:
            writes = [
                partial(
                    append_days,
                    ledger,
                    _with_daily_running_total(entries.filter(is_due), ledger),
                    batch.batch_id,
                ),
                partial(pending.replace, entries.filter(~is_due)),
                partial(
                    quarantine.append,
                    batch.logs.withColumn("reason", quarantine_reason).dropna(
                        subset="reason"
                    ),
                ),
                partial(
                    append_days,
                    seen,
                    batch.logs.select("log_id", "date"),
                    batch.batch_id,
                ),
            ]
            with StoredTable.together(ledger, pending, quarantine, seen):
                run_writes_concurrently(spark, writes)

    tables = resolve_tables(spark, source)
    feed = read_timed_usage(tables, files_per_batch, max_delay_days)
    backlog_max_event_time = get_backlog_max_event_time(tables, max_delay_days)
    run_deduplicated_stream(
        feed,
        folder,
        seen,
        on_batch,
        horizon_days,
        every,
        max_delay_days,
        backlog_max_event_time,
    )
    return ledger.read().drop(MONTH)


def stream_closed_days(
    spark: SparkSession,
    source: Source,
    *,
    wait_days: int = 1,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each account's daily usage once the watermark closes the day, and append late logs as corrections.

    This is ``stream_daily_usage`` in append mode: rows are not deduplicated, and stored entries are never looked up.
    Open days are event-time windows in Spark's state, each closing when usage dated more than ``wait_days`` later
    arrives. A log immediately becomes a correction if its day has closed or it was reported more than ``wait_days``
    after its date. So does a log reported before its date, which could otherwise close every day prematurely. If the
    first run finds a large backlog, the days it will close bypass the state and are buffered in ``<output>/pending``
    as needed.

    Returns ``<output>/entries`` summed per account, day and entry type. ``read_batch_counts`` covers every dated row.
    """
    folder = resolve_output_folder(spark, output, "closed-days")
    entries = open_monthly_table(spark, f"{folder}/entries")
    metadata_store = BatchMetadataStore(spark, folder)
    tables = resolve_tables(spark, source)
    pending = StoredTable(spark, f"{folder}/pending")
    feed = drop_null_keys(read_timed_usage(tables, files_per_batch))
    in_grace_period = fill_null(
        reporting_delay(col("date")).between(0, wait_days), False
    )
    epoch_day = unix_date("date")
    backlog_end = _resolve_backlog_end(
        tables,
        folder,
        when(in_grace_period & isnotnull("account_id"), epoch_day - wait_days),
    )
    feed = feed.select(*_ACCOUNT_DAY_KEYS, CREDITS, in_grace_period.alias("punctual"))
    is_on_time = col("punctual")
    in_backlog = epoch_day.between(0, backlog_end - 1)

    def post_entries(rows: DataFrame, batch_id: int) -> None:
        watermark = (
            metadata_store.before(batch_id).get("watermark", 0) // SECONDS_PER_DAY
        )
        close_entries = rows.filter(isnotnull("entry_type"))
        logs = rows.filter(isnull("entry_type"))
        # Spark has dropped the logs of any day behind the watermark, unless the current batch is closing that day.
        first_open_day = close_entries.agg(
            least(F.min(epoch_day), lit(watermark))
        ).first()[0]
        is_accepted = is_on_time & (epoch_day >= first_open_day)
        next_watermark = greatest(
            F.max(when(is_on_time, epoch_day)) - wait_days, lit(watermark)
        ).cast("bigint")
        counts = logs.agg(
            count("*").alias("rows_read"),
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("diverted"),
            (next_watermark * SECONDS_PER_DAY).alias("watermark"),
        ).first()
        metadata_store.write(batch_id, counts.asDict())
        corrections = daily_usage(logs.filter(~is_accepted)).withColumn(
            "entry_type", lit(CORRECTION)
        )

        def append_entries(*extra_entries: DataFrame) -> None:
            new_entries = union_by_name(
                close_entries.select(*corrections.columns), corrections, *extra_entries
            )
            append_days(
                entries, new_entries.withColumn("batch_id", lit(batch_id)), batch_id
            )

        if watermark >= backlog_end:
            append_entries()
            return
        backlog_totals = daily_usage(logs.filter(is_accepted & in_backlog))
        backlog_totals = (
            _aggregate_entries(
                union_by_name(backlog_totals, pending.read()), _ACCOUNT_DAY_KEYS
            )
            if pending.exists()
            else backlog_totals
        )
        is_due = epoch_day < counts.watermark // SECONDS_PER_DAY
        with StoredTable.together(entries, pending):
            append_entries(
                backlog_totals.filter(is_due).withColumn("entry_type", lit(CLOSE))
            )
            pending.replace(backlog_totals.filter(~is_due))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if every row is consumed, even in a replayed batch.
        with staged_batch(batch) as rows:
            if not entries.has_batch(batch_id):
                post_entries(rows, batch_id)

    windows = _aggregate_daily_windows(feed.filter(is_on_time & ~in_backlog), wait_days)
    run_stream_with_metrics(
        union_by_name(observe_input_rows(feed), windows), folder, on_batch, every
    )
    return _aggregate_entries(
        spread(entries.read(), *_ACCOUNT_DAY_KEYS), [*_ACCOUNT_DAY_KEYS, "entry_type"]
    )


def _resolve_backlog_end(tables: Tables, folder: str, first_open_day: Column) -> int:
    """Return the first epoch day to aggregate in event-time windows.

    The first run persists this value, so no day is held in both Spark's state and the pending table.
    """
    spark = tables.spark
    path = f"{folder}/backlog_end"
    if not files.exists(spark, path):
        has_checkpoint = files.exists(spark, f"{folder}/_checkpoint")
        backlog_end = (
            None if has_checkpoint else greatest_in_backlog(tables, first_open_day)
        )
        files.write_text(spark, path, str(max(backlog_end or 0, 0)))
    return int(files.read_text(spark, path))


def _aggregate_daily_windows(logs: DataFrame, wait_days: int) -> DataFrame:
    """Aggregate usage per account in one-day tumbling windows, each emitted when the watermark passes its end."""
    midnight = timestamp_seconds(unix_date("date").cast("bigint") * SECONDS_PER_DAY)
    watermarked = logs.withColumn("used_at", midnight).withWatermark(
        "used_at", f"{wait_days} days"
    )
    aggregations = [
        lit(CLOSE).alias("entry_type"),
        count("*").alias("logs"),
        credit_total().alias("credits"),
    ]
    return (
        watermarked.groupBy(window("used_at", "1 day"), *_ACCOUNT_DAY_KEYS)
        .agg(*aggregations)
        .drop("window")
    )


def _epoch_seconds_to_date(epoch_seconds: int | None) -> Column:
    return date_from_unix_date(
        lit(None if epoch_seconds is None else epoch_seconds // SECONDS_PER_DAY)
    )


def _with_posting_columns(
    logs: DataFrame, wait_days: int, posted_through: Column
) -> DataFrame:
    """Add ``entry_type`` and ``posted_on``, which is always later than ``posted_through``."""
    close_date = date_add("date", wait_days + 1)
    posted_on = greatest(
        close_date,
        date_add(col("reported_at").cast("date"), 1),
        date_add(posted_through, 1),
    )
    entry_type = when(posted_on == close_date, CLOSE).otherwise(CORRECTION)
    return logs.withColumns({"posted_on": posted_on, "entry_type": entry_type})


def _aggregate_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("logs").alias("logs"), credit_total("credits").alias("credits")
    )


def _with_daily_running_total(due_entries: DataFrame, ledger: StoredTable) -> DataFrame:
    """Add the running total per account and day, reading the ledger only for the days being corrected."""
    entries = due_entries.withColumn("new", lit(True))
    if ledger.exists():
        corrected_keys = due_entries.filter(col("entry_type") == CORRECTION).select(
            *_ACCOUNT_DAY_KEYS
        )
        entries = union_by_name(
            entries,
            read_matching_dates(ledger, corrected_keys)
            .join(corrected_keys, _ACCOUNT_DAY_KEYS, "left_semi")
            .select(*due_entries.columns),
        )
    running_total = credit_total(
        "credits",
        over=cumulative_rows(
            Window.partitionBy(*_ACCOUNT_DAY_KEYS).orderBy("posted_on")
        ),
    )
    return entries.withColumn("day_credits", running_total).filter("new").drop("new")
