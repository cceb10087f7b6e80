"""Incremental daily usage totals from CSV files in a drop folder.

A new record can move its log to any other date, and log ids are unordered. Spark's state therefore tracks the dates
seen for each log, so a micro-batch reads stored records for those dates only, and none at all if its logs are new.
"""

import re
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from revpulse.functions.amounts import exact
from revpulse.functions.basics import fill_null
from revpulse.operators.frames import union_by_name
from revpulse.operators.history import find_stored_matches
from revpulse.operators.usage import drop_null_keys
from revpulse.sources.csv_records import (
    LINE_ORDER,
    ORIGIN,
    accepted,
    list_versions,
    number_lines,
    parse_every_line,
    parse_lines,
    placed_lines,
    rejected,
)
from revpulse.sources.scratch import cached, materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, open_csv_folder
from revpulse.streaming.feeds import feed_reader, repeat, run_stream
from revpulse.streaming.totals import (
    upsert_totals,
    append_days,
    open_monthly_table,
    read_matching_dates,
    with_month,
)
from revpulse.vocabulary import CREDITS

# Values of this magnitude or greater could overflow an exact sum, so they are summed separately as doubles.
CREDITS_OUTLIER_THRESHOLD = 1e18

_DATASET = "daily_usage_logs"
_RECORD_COLUMNS = (*ORIGIN, "account_id", "date", CREDITS)
_FILES_PER_SWEEP = 1000
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def stream_csv_usage_drops(
    spark: SparkSession,
    source: Source,
    *,
    pattern: str = "*.[cC][sS][vV]",
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain log counts and credits per account id and day from a drop folder of usage CSV files with headers.

    Reads every file under ``source`` whose name matches ``pattern``. Logs are deduplicated by keeping the last record
    in file path and line order, regardless of arrival order; a re-export retracts the previous value. Overwriting a
    file replaces all of its previous records, while deleting a file has no effect.

    Totals are written to ``<output>/days`` and invalid lines to ``<output>/rejected_lines``. Neither invalid lines nor
    extreme values fail the stream. Outliers are summed in separate columns, so retracting one leaves the rest exact.
    """
    drop_folder = open_csv_folder(spark, source).folder
    folder = resolve_output_folder(spark, output, "csv-usage-drops")
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    tables = _IngestionTables(spark, folder)

    def on_batch(rows: DataFrame, _: int) -> None:
        # Spark commits its state only if every row is consumed, even in a replayed batch.
        rows = materialize(rows)
        is_line = isnotnull("file_name")
        tables.take(
            rows.filter(is_line).drop("date"), rows.filter(~is_line).select("date")
        )

    def ingest_available_files() -> None:
        incoming_lines = placed_lines(
            feed_reader(spark, files_per_batch)
            .options(**read_options)
            .text(drop_folder),
            _DATASET,
        )
        run_stream(
            union_by_name(incoming_lines, _get_duplicate_log_dates(incoming_lines)),
            folder,
            on_batch,
        )
        # Spark's file source never rereads a path, so detect overwritten files by size and modification time.
        modified_files = tables.unknown(
            list_versions(spark, [drop_folder], **read_options)
        )
        for file_batch in batched(
            modified_files.toLocalIterator(), files_per_batch or _FILES_PER_SWEEP
        ):
            paths = [
                _GLOB_CHARACTER.sub(r"\\\g<0>", version.file_name)
                for version in file_batch
            ]
            tables.take(
                placed_lines(spark.read.text(paths, recursiveFileLookup=True), _DATASET)
            )

    repeat(spark, ingest_available_files, every)
    outlier_credits = when(col("outsized_logs") > 0, col("outsized_credits")).otherwise(
        0.0
    )
    credits = (col("credits").cast("double") + outlier_credits).alias("credits")
    return (
        tables.days.read()
        .filter(col("logs") > 0)
        .select("account_id", "date", "logs", credits)
    )


class _IngestionTables:
    """The daily totals and their supporting tables, which are all committed together.

    ``records`` is append-only. It holds the last record per log and file with ``sign`` 1, plus the same row with -1
    once a new version of the file retracts it. ``swept`` holds the ids and dates of records ingested outside the
    stream, which are therefore missing from the streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.days = open_monthly_table(
            spark, f"{folder}/days", key=["account_id", "date"]
        )
        self.files = StoredTable(spark, f"{folder}/files", key=["file_name"])
        self.records = open_monthly_table(spark, f"{folder}/records")
        self.swept = StoredTable(spark, f"{folder}/swept_logs")
        self.unfit = StoredTable(spark, f"{folder}/rejected_lines")

    def unknown(self, versions: DataFrame) -> DataFrame:
        """Return the file versions that have not been ingested yet."""
        return versions.join(self.files.read(), ["file_name", "stamp"], "left_anti")

    def take(self, lines: DataFrame, dates: DataFrame | None = None) -> None:
        """Ingest ``lines``, skipping file versions that have already been ingested.

        The stream passes the ``dates`` it has seen for these logs. Overwritten files require a scan of all records.
        """
        versions = materialize(lines.select("file_name", "stamp").distinct())
        has_history = self.files.exists()
        # Safe to collect: these are at most one batch of files, which the driver has already listed.
        known_files = (
            versions.join(self.files.read(), "file_name").collect()
            if has_history
            else []
        )
        unchanged_files = [
            name
            for name, current_stamp, stored_stamp in known_files
            if current_stamp == stored_stamp
        ]
        modified_files = [
            name
            for name, current_stamp, stored_stamp in known_files
            if current_stamp != stored_stamp
        ]
        if has_history and len(unchanged_files) == versions.count():
            return
        parsed = parse_lines(
            number_lines(lines.filter(~col("file_name").isin(unchanged_files))),
            _DATASET,
        )
        with StoredTable.together(
            self.days, self.files, self.records, self.swept, self.unfit
        ):
            with cached(parsed):
                self.unfit.append(rejected(parsed))
                changes = materialize(
                    union_by_name(
                        _get_latest_records_per_file(parsed),
                        *self._withdrawals(modified_files),
                    )
                )
            existing_records = (
                self._earlier_records(changes, None if modified_files else dates)
                if has_history
                else changes.limit(0)
            )
            upsert_totals(
                self.days, with_month(_compute_daily_deltas(existing_records, changes))
            )
            append_days(self.records, changes)
            if dates is None:
                self.swept.append(
                    changes.filter(col("sign") > 0).select("log_id", "date")
                )
            self.files.upsert(versions)

    def _earlier_records(
        self, changes: DataFrame, dates: DataFrame | None
    ) -> DataFrame:
        if dates is None:
            return find_stored_matches(self.records.read(), changes, "log_id")
        if self.swept.exists():
            dates = union_by_name(
                dates, find_stored_matches(self.swept.read(), changes, "log_id")
            )
        return find_stored_matches(
            read_matching_dates(self.records, dates), changes, "log_id"
        )

    def _withdrawals(self, file_names: list[str]) -> list[DataFrame]:
        if not file_names:
            return []
        file_records = self.records.read().filter(col("file_name").isin(file_names))
        return [
            file_records.groupBy("log_id", *_RECORD_COLUMNS)
            .agg((-F.sum("sign")).alias("sign"))
            .filter(col("sign") != 0)
        ]


def _get_duplicate_log_dates(lines: DataFrame) -> DataFrame:
    """Emit every ``date`` seen so far, including null, for the logs in each micro-batch that have multiple records."""
    unnumbered = lines.withColumns(dict.fromkeys(LINE_ORDER, lit(None)))
    records = accepted(parse_every_line(unnumbered, _DATASET), _DATASET)
    logs = records.groupBy("log_id").agg(
        count("*").alias("records"), collect_set(struct("date")).alias("dates")
    )
    return logs.filter(col("records") > 1).select(inline("dates"))


def _get_latest_records_per_file(parsed: DataFrame) -> DataFrame:
    latest_records = (
        accepted(parsed, _DATASET)
        .groupBy("log_id", "file_name")
        .agg(F.max(struct(*_RECORD_COLUMNS)).alias("record"))
    )
    return latest_records.select(
        "log_id", "record.*", lit(1).cast("bigint").alias("sign")
    )


def _compute_daily_deltas(existing_records: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute deltas per account and day by retracting each log's previous latest record and adding its new one.

    ``existing_records`` must contain every stored record of the logs in ``changes``.
    """

    def get_latest_record(count_column: str, sign: int) -> Column:
        return F.max(
            when(
                col(count_column) > 0, struct(*_RECORD_COLUMNS, lit(sign).alias("sign"))
            )
        )

    history = union_by_name(
        existing_records.withColumn("before", col("sign")), changes
    ).groupBy("log_id", *_RECORD_COLUMNS)
    net_counts = history.agg(
        F.sum("before").alias("before"), F.sum("sign").alias("after")
    )
    latest_records = net_counts.groupBy("log_id").agg(
        array(get_latest_record("before", -1), get_latest_record("after", 1)).alias(
            "both"
        )
    )
    is_outlier = fill_null(F.abs(CREDITS) >= CREDITS_OUTLIER_THRESHOLD, False)
    signed_credits = col("sign") * col(CREDITS)
    return (
        drop_null_keys(latest_records.select(inline("both")))
        .groupBy("account_id", "date")
        .agg(
            F.sum("sign").alias("logs"),
            F.sum(exact(when(~is_outlier, signed_credits))).alias("credits"),
            fill_null(F.sum(when(is_outlier, col("sign"))), 0).alias("outsized_logs"),
            fill_null(F.sum(when(is_outlier, signed_credits)), 0.0).alias(
                "outsized_credits"
            ),
        )
    )
