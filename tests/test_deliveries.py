"""Tests for report output files: JSON documents, status files and the executive report."""

import json
from pathlib import Path

import pytest

from revpulse.errors import MissingInputError
from revpulse.plans import executive
from revpulse.plans.dashboard import dashboard_metrics, executive_summary
from revpulse.plans.outreach import draft_interventions, interventions_for
from revpulse.plans.triage import triage_table
from revpulse.sources.releases import get_current_release
from tests.comparison import assert_matches_reference_sql, rows


def documents(spark, output, name="rows"):
    part_files = sorted(
        Path(get_current_release(spark, output).folder, name).glob("part-*")
    )
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def status(spark, output):
    return json.loads(
        Path(get_current_release(spark, output).folder, "status.json").read_text()
    )


def test_dashboard_writes_json_document_per_filter_combination(
    spark, five_accounts, output
):
    dashboard_metrics(spark, five_accounts, output=output)
    assert (
        len({(doc["region"], doc["segment"]) for doc in documents(spark, output)}) == 20
    )


def test_summary_is_written_in_quarter_order(spark, five_accounts, output):
    executive_summary(spark, five_accounts, output=output)
    assert [doc["quarter"] for doc in documents(spark, output)] == [
        "Q1 2026",
        "Q2 2026",
        "Q3 2026",
        "Q4 2026",
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_triage_table_is_written_in_position_order(spark, medium, output, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = triage_table(spark, medium, output=output).count()
    assert row_count > 100
    assert [doc["position"] for doc in documents(spark, output)] == list(
        range(1, row_count + 1)
    )


def test_interventions_use_stored_scorecard(
    spark, five_accounts, empty, tmp_path, output
):
    scorecard_path = str(tmp_path / "scorecard")
    executive.executive_scorecard(spark, five_accounts, output=scorecard_path)
    draft_interventions(spark, empty, scorecard=scorecard_path, output=output)
    assert status(spark, output)["status"] == "success"
    assert {doc["account"] for doc in documents(spark, output, "interventions")} == {
        "Burst",
        "Silent",
    }


def test_empty_input_succeeds_with_no_interventions(spark, empty, output):
    draft_interventions(spark, empty, output=output)
    assert status(spark, output)["status"] == "success"
    assert documents(spark, output, "interventions") == []


def test_missing_scorecard_writes_error_status(spark, five_accounts, tmp_path, output):
    with pytest.raises(MissingInputError) as exc_info:
        draft_interventions(
            spark, five_accounts, scorecard=str(tmp_path / "nowhere"), output=output
        )
    assert status(spark, output) == {"status": "error", "message": str(exc_info.value)}


def test_interventions_handle_missing_or_string_scorecard_columns(spark):
    def build_draft(**columns):
        row = {"account_name": "N", "activation_status": "Unactivated", **columns}
        return (
            interventions_for(
                spark.createDataFrame([{"annual_commit_dollars": "$5,000", **row}])
            )
            .first()
            .draft
        )

    assert build_draft().endswith("flagged N for Unknown Anomaly.")
    assert "stalled out at 0% of" in build_draft(edge_case_flag="Spike & Drop")
    assert "stalled out at 36% of" in build_draft(
        edge_case_flag="Spike & Drop", consumption_pct="36%"
    )
    assert "ARR of $5,000 but" in build_draft(edge_case_flag="Old Shelfware")


def test_executive_report_includes_formatted_values(spark, five_accounts, output):
    executive.executive_report_export(spark, five_accounts, output=output)
    sheet_df = spark.read.parquet(
        f"{get_current_release(spark, output).folder}/{executive.SCORECARD_SHEET}"
    )
    formatted_rows = rows(
        sheet_df, "account_id", "annual_commit_dollars_text", "consumption_pct_text"
    )
    assert (formatted_rows[0], formatted_rows[-1]) == (
        ("A1", "$120,000", "91%"),
        ("STRAY", "N/A", "N/A"),
    )


def test_executive_report_exports_as_csv(spark, awkward):
    totals_df = executive.executive_report_export(spark, awkward, file_format="csv")
    assert_matches_reference_sql(totals_df, "executive_report_export", awkward)
