"""Streaming log deduplication that uses expiring state without dropping late logs.

A duplicate has the same ``reported_at`` as the original. If that is within the deduplication horizon of the latest
log, Spark's state detects the duplicate and no stored ids are read. Older rows, which Spark may drop, are instead
diverted to a lookup against the stored logs for their date. A large backlog is also diverted, up to one horizon before
its latest log: Spark only advances the watermark between batches, so it would first load every backlog id into state.

Spark does no map-side combine before shuffling rows to the state store. To limit skew, rows are first deduplicated per
input partition, so a heavily duplicated log reaches its final task only once per input partition.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from revpulse.errors import ConfigurationError
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import (
    SECONDS_PER_DAY,
    reported_within_delay,
    reported_epoch_seconds,
)
from revpulse.operators.frames import union_by_name
from revpulse.operators.history import find_new_records
from revpulse.sources import files
from revpulse.sources.scratch import staged
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Tables
from revpulse.streaming.accounting import (
    BatchMetadataStore,
    observe_input_rows,
    run_stream_with_metrics,
)
from revpulse.streaming.feeds import greatest_in_backlog, staged_batch
from revpulse.streaming.totals import read_matching_dates

# Long enough to cover a redelivery after a weekend.
HORIZON_DAYS = 3


@dataclass(frozen=True)
class NewLogsBatch:
    """The previously unseen ``logs`` in a micro-batch.

    ``previous_clock`` and ``clock`` are the maximum ``reported_at`` before and after the batch, in epoch seconds,
    or None before the first log.
    """

    batch_id: int
    logs: DataFrame
    previous_clock: int | None
    clock: int | None
    _records: BatchMetadataStore
    _counts: dict[str, int | None]

    def record(self, **extra_counts: int) -> None:
        """Persist the batch's counts and maximum event time. Must be called before the logs are written."""
        self._records.write(
            self.batch_id, {**self._counts, **extra_counts, "clock": self.clock}
        )


def get_backlog_max_event_time(
    tables: Tables, max_delay_days: int | None = None
) -> int | None:
    """Return the maximum event time currently in the feed, in epoch seconds, or None if the backlog is small."""
    return greatest_in_backlog(
        tables, when(reported_within_delay(max_delay_days), reported_epoch_seconds())
    )


def run_deduplicated_stream(
    feed: DataFrame,
    folder: str,
    seen: StoredTable,
    on_batch: Callable[[NewLogsBatch], None],
    horizon_days: int = HORIZON_DAYS,
    every: str | None = None,
    max_delay_days: int | None = None,
    backlog_max_event_time: int | None = None,
) -> None:
    """Deduplicate the feed and pass each micro-batch's new logs to ``on_batch``.

    The callback must record the batch, then append its log ids and dates to the monthly table ``seen`` under the
    batch id. Batches already in ``seen`` are skipped on replay. ``max_delay_days`` is the limit the feed was read
    with. Both it and the horizon may change between runs. ``backlog_max_event_time``, from
    :func:`get_backlog_max_event_time`, only affects which rows are diverted, never which logs count as new.
    """
    if horizon_days < 0:
        raise ConfigurationError(f"the horizon must not be negative: {horizon_days}")
    metadata_store = BatchMetadataStore(feed.sparkSession, folder)
    horizon = horizon_days * SECONDS_PER_DAY
    backlog_end = _resolve_backlog_end(
        feed.sparkSession, f"{folder}/backlog", (backlog_max_event_time or 0) - horizon
    )
    recent_logs = (
        feed.filter(reported_epoch_seconds() > backlog_end) if backlog_end else feed
    )
    deduplicated = (
        recent_logs.withColumns(
            {
                "sent": timestamp_seconds(reported_epoch_seconds()),
                "reader": spark_partition_id(),
            }
        )
        .withWatermark("sent", f"{horizon_days} days")
        .dropDuplicatesWithinWatermark(["log_id", "reader"])
        .drop("reader")
        .dropDuplicatesWithinWatermark(["log_id"])
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if every row is consumed, even in a replayed batch.
        with staged_batch(batch.drop("sent")) as rows:
            if not seen.has_batch(batch_id):
                with _deduplicate_batch(
                    rows,
                    batch_id,
                    metadata_store,
                    seen,
                    horizon,
                    backlog_end,
                    max_delay_days,
                ) as new_logs:
                    on_batch(new_logs)

    combined = union_by_name(
        observe_input_rows(feed).withColumn("passed", lit(False)),
        deduplicated.withColumn("passed", lit(True)),
    )
    run_stream_with_metrics(combined, folder, process_batch, every)


def _resolve_backlog_end(spark: SparkSession, folder: str, requested_end: int) -> int:
    """Return the epoch second up to which logs bypass the state. It is persisted before use and never decreases."""
    stored_end = max(
        (int(name) for name in files.list_names(spark, folder) if name.isdigit()),
        default=0,
    )
    if requested_end > stored_end:
        files.write_text(spark, f"{folder}/{requested_end}", "")
    return max(requested_end, stored_end)


@contextmanager
def _deduplicate_batch(
    rows: DataFrame,
    batch_id: int,
    records: BatchMetadataStore,
    seen: StoredTable,
    horizon: int,
    backlog_end: int,
    max_delay_days: int | None,
) -> Iterator[NewLogsBatch]:
    """Yield the previously unseen logs in a micro-batch.

    ``rows`` holds every input row, plus a copy marked ``passed`` of each row kept by Spark's stateful deduplication.
    """
    previous_metadata = records.before(batch_id)
    previous_max_event_time = previous_metadata.get("clock")
    # Like Spark's, this watermark starts at the Unix epoch and never decreases, even if the horizon changes.
    watermark = max(
        previous_metadata.get("watermark", 0),
        (previous_max_event_time or 0) - horizon,
        backlog_end,
    )
    # Logs read without a timestamp are not retained in state, so the strictest delay limit so far bounds what it covers.
    strictest_delay_days = min(
        {previous_metadata.get("max_delay_days"), max_delay_days} - {None}, default=None
    )
    is_recent = fill_null(
        (reported_epoch_seconds() > watermark)
        & reported_within_delay(strictest_delay_days),
        False,
    )
    passed_dedup = col("passed")
    rows_read, accepted_count, new_count, max_event_time = rows.agg(
        count_if(~passed_dedup),
        count_if(~passed_dedup & is_recent),
        count_if(passed_dedup & is_recent),
        greatest(F.max(reported_epoch_seconds()), lit(previous_max_event_time)),
    ).first()
    logs = rows.filter(passed_dedup & is_recent)
    with ExitStack() as stack:
        if accepted_count < rows_read:
            diverted = rows.filter(~passed_dedup & ~is_recent).drop("passed")
            unique_diverted = stack.enter_context(staged(diverted.distinct()))
            if seen.exists():
                unique_diverted = stack.enter_context(
                    staged(
                        find_new_records(
                            unique_diverted,
                            read_matching_dates(seen, unique_diverted),
                            "log_id",
                        )
                    )
                )
            logs, new_count = (
                union_by_name(logs, unique_diverted),
                new_count + unique_diverted.count(),
            )
        counts = {
            "rows_read": rows_read,
            "accepted": accepted_count,
            "diverted": rows_read - accepted_count,
            "copies": rows_read - new_count,
            "watermark": max(watermark, (max_event_time or 0) - horizon),
            "max_delay_days": strictest_delay_days,
        }
        yield NewLogsBatch(
            batch_id,
            logs.drop("passed"),
            previous_max_event_time,
            max_event_time,
            records,
            counts,
        )
