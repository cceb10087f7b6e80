"""Row count reconciliation for watermarked streams.

Spark silently drops rows older than the watermark, so the jobs route late rows separately. Two records per micro-batch
verify that none are lost: the job's counts in ``<output>/batches`` and Spark's metrics in ``<output>/progress``.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from revpulse.errors import MissingInputError
from revpulse.functions.basics import fill_null
from revpulse.sources import files
from revpulse.streaming.feeds import run_stream

log = logging.getLogger(__name__)

_FEED_METRICS = "feed"
_PROGRESS_SCHEMA = "batch_id long, input_rows long, dropped_by_watermark long, state_rows long, expired_state_rows long"

# Spark delivers listener events asynchronously and may drop them under load.
_LISTENER_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class BatchMetadataStore:
    """Stores one JSON metadata record per micro-batch in a subfolder of a job's output."""

    spark: SparkSession
    output: str
    kind: str = "batches"

    @property
    def folder(self) -> str:
        """The folder containing the records."""
        return f"{self.output}/{self.kind}"

    def write(self, batch_id: int, record: dict) -> None:
        """Write a batch's record, skipping batches recorded before a restart and negative (placeholder) batch IDs."""
        if batch_id >= 0 and not files.exists(self.spark, self._path(batch_id)):
            files.write_text(
                self.spark,
                self._path(batch_id),
                json.dumps({"batch_id": batch_id, **record}),
            )

    def before(self, batch_id: int) -> dict:
        """Return the previous batch's record, or an empty dict for the first batch."""
        return (
            json.loads(files.read_text(self.spark, self._path(batch_id - 1)))
            if batch_id > 0
            else {}
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all batch records into a DataFrame."""
        folders = [self.folder] if files.exists(self.spark, self.folder) else []
        if not folders and not schema:
            raise MissingInputError(
                f"no micro-batch has been recorded in {self.folder}"
            )
        return self.spark.read.json(folders, schema, pathGlobFilter="*.json")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id:010}.json"


class ProgressRecorder(StreamingQueryListener):
    """Listener that records Spark's progress metrics for each micro-batch of the query named ``query_name``."""

    def __init__(self, metadata_store: BatchMetadataStore) -> None:
        self.query_name = f"revpulse_{uuid.uuid4().hex}"
        self._records = metadata_store
        self._run_id: uuid.UUID | None = None
        self._ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        input_metrics = progress.observedMetrics.get(_FEED_METRICS)
        state_operators = progress.stateOperators
        record = {
            "input_rows": input_metrics["rows"] if input_metrics else 0,
            "dropped_by_watermark": sum(
                operator.numRowsDroppedByWatermark for operator in state_operators
            ),
            "state_rows": sum(operator.numRowsTotal for operator in state_operators),
            "expired_state_rows": sum(
                operator.numRowsRemoved for operator in state_operators
            ),
        }
        self._records.write(progress.batchId, record)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()

    def wait_for_the_last_batch(self) -> None:
        """Wait for the query's termination event if the query was started, logging a warning on timeout."""
        if self._run_id and not self._ended.wait(_LISTENER_TIMEOUT_SECONDS):
            log.warning(
                "Spark's counts of the last batches may be missing from %s",
                self._records.folder,
            )


def observe_input_rows(stream_df: DataFrame) -> DataFrame:
    """Attach the metric recorded as ``input_rows``. Spark's built-in metric counts rows once per use of the source."""
    return stream_df.observe(_FEED_METRICS, count("*").alias("rows"))


def run_stream_with_metrics(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call :func:`~revpulse.streaming.feeds.run_stream` in append mode and record Spark's metrics for each batch."""
    spark = stream_df.sparkSession
    recorder = ProgressRecorder(BatchMetadataStore(spark, folder, "progress"))
    spark.streams.addListener(recorder)
    try:
        run_stream(stream_df, folder, on_batch, every, "append", recorder.query_name)
    finally:
        recorder.wait_for_the_last_batch()
        spark.streams.removeListener(recorder)


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Reconcile the job's row counts with Spark's metrics for each micro-batch.

    A batch is ``balanced`` if every input row was either ``accepted`` by the stateful operator or ``diverted``, and
    the watermark dropped no more rows than were diverted. Spark's metrics are null for a batch that completed just
    before a crash.
    """
    job_counts_df = BatchMetadataStore(spark, output).read()
    progress_df = BatchMetadataStore(spark, output, "progress").read(_PROGRESS_SCHEMA)
    all_rows_handled = coalesce("input_rows", "rows_read") == col("accepted") + col(
        "diverted"
    )
    no_rows_lost = fill_null("dropped_by_watermark", 0) <= col("diverted")
    return job_counts_df.join(progress_df, "batch_id", "left").withColumn(
        "balanced", all_rows_handled & no_rows_lost
    )
