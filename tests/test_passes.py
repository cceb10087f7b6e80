"""Tests for how many times a job scans its largest input when broadcast joins are disabled."""

import pytest

from revpulse.jobs import JOBS
from revpulse.sources.tables import ParquetTables
from revpulse.streaming import usage_tables
from tests.comparison import query

USAGE_TABLE = "daily_usage_logs"

SCAN_COUNT_CASES = [
    ("approx_active_accounts", USAGE_TABLE, 1),
    ("time_to_activation", USAGE_TABLE, 1),
    ("detect_post_contract", USAGE_TABLE, 2),
    ("dq_orphaned_usage", USAGE_TABLE, 2),
    ("dq_report", USAGE_TABLE, 2),
    ("dq_rogue_usage", USAGE_TABLE, 2),
    ("edge_case_verification", USAGE_TABLE, 2),
    ("intervention_effect", USAGE_TABLE, 2),
    ("quarantine_split", USAGE_TABLE, 2),
    ("stream_quarantine", USAGE_TABLE, 2),
    ("validated_scorecard_run", USAGE_TABLE, 2),
    ("append_usage_exports", "csv_lines", 1),
    ("load_csv_exports", "csv_lines", 1),
]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("job", "table", "passes"), SCAN_COUNT_CASES)
def test_largest_input_scan_count_is_within_limit(
    spark, small, monkeypatch, job, table, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def with_row_counter(read_table):
        def wrapper(tables, name, *args):
            df = read_table(tables, name, *args)
            return df.mapInArrow(count_rows, df.schema) if name == table else df

        return wrapper

    monkeypatch.setattr(ParquetTables, "_open", with_row_counter(ParquetTables._open))
    monkeypatch.setattr(
        usage_tables, "read_feed", with_row_counter(usage_tables.read_feed)
    )
    JOBS[job](spark, small).collect()
    assert 1 <= rows_read.value / query(small, f"FROM {table}").num_rows <= passes
