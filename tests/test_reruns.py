"""Tests for idempotency and failure recovery in jobs that persist their results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from revpulse.jobs import JOBS
from revpulse.plans import validated_run
from revpulse.plans.ingest import append_usage_exports, merge_contract_changes
from revpulse.plans.refresh import scorecard_incremental_refresh
from revpulse.plans.scorecards import account_health_scorecard, scorecard_backfill
from revpulse.sources.releases import get_current_release, find_release
from revpulse.sources.stored import read_stored
from tests import datasets
from tests.comparison import assert_matches_reference_sql, query, rows
from tests.datasets import ANCHOR, account, contract, day, log, write_file

ONE_ACCOUNT = {
    "accounts": [account("A")],
    "contracts": [contract("C", "A", "2026-01-01", ANCHOR)],
}


@pytest.mark.parametrize(
    "name",
    [
        "load_csv_exports",
        "export_source_csv",
        "quarantine_split",
        "executive_report_export",
        "weekly_health_snapshots",
    ],
)
def test_rerun_replaces_previous_output(spark, small, awkward, output, name):
    JOBS[name](spark, awkward, output=output)
    assert_matches_reference_sql(JOBS[name](spark, small, output=output), name, small)
    assert get_current_release(spark, output).number == 2


def test_failed_run_preserves_previous_scorecard(
    spark, five_accounts, output, stop_before_publishing
):
    previous_rows = rows(account_health_scorecard(spark, five_accounts, output=output))
    stop_before_publishing()
    with pytest.raises(RuntimeError, match="simulated crash"):
        account_health_scorecard(
            spark, five_accounts, anchor=day("2026-03-31"), output=output
        )
    assert rows(read_stored(spark, output)) == previous_rows


def test_interrupted_backfill_resumes_with_missing_anchor_dates(
    spark, small, output, stop_before_publishing
):
    stop_before_publishing(skip=1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        scorecard_backfill(spark, small, anchors_per_step=5, output=output)
    published_files = set(read_stored(spark, output).inputFiles())
    history_df = scorecard_backfill(spark, small, output=output)
    assert published_files < set(history_df.inputFiles())
    assert_matches_reference_sql(history_df, "scorecard_backfill", small)


def test_recomputing_one_anchor_date_replaces_only_its_rows(
    spark, five_accounts, small, output
):
    scorecard_backfill(spark, five_accounts, first=day("2026-11-01"), output=output)
    december_count = scorecard_backfill(
        spark, small, first=ANCHOR, recompute=True, output=output
    ).count()
    assert december_count > 5
    counts_df = read_stored(spark, output).groupBy("anchor_date").count()
    assert rows(counts_df) == [(day("2026-11-30"), 5), (ANCHOR, december_count)]


def test_refresh_writes_only_affected_accounts_and_is_idempotent(
    spark, make_tables, output, stop_before_publishing
):
    tables = datasets.five_accounts()
    source = make_tables(**tables)
    baseline_rows = rows(scorecard_incremental_refresh(spark, source, output=output))
    logs = [*tables["daily_usage_logs"], log("A2", "2026-12-01", 500.0, delay_days=40)]
    write_file(Path(source, "daily_usage_logs.parquet"), "daily_usage_logs", logs)

    stop_before_publishing()
    with pytest.raises(RuntimeError, match="simulated crash"):
        scorecard_incremental_refresh(spark, source, output=output)
    assert (
        rows(read_stored(spark, f"{output}/{ANCHOR}").drop("credits_at_close"))
        == baseline_rows
    )

    for _ in range(2):
        refreshed_df = scorecard_incremental_refresh(spark, source, output=output)
        assert set(rows(refreshed_df)) - set(baseline_rows) == {
            ("A2", 120_000, 2958.90, 1545, 120_000, 120_000, 0)
        }
    assert rows(
        spark.read.parquet(get_current_release(spark, f"{output}/{ANCHOR}").folder),
        "account_id",
    ) == [("A2",)]


def test_contract_merge_handles_partial_duplicate_and_out_of_order_batches(
    spark, make_tables, awkward, output
):
    tables = datasets.generate_edge_case_rows(seed=1)
    changes = tables["contract_changes"]
    for batch in (changes[0::2], changes[1::2], changes[0::2]):
        source = make_tables(contracts=tables["contracts"], contract_changes=batch)
        merged_df = merge_contract_changes(spark, source, output=output)
    assert_matches_reference_sql(merged_df, "merge_contract_changes", awkward)
    assert spark.read.parquet(get_current_release(spark, output).folder).isEmpty()


def test_usage_exports_are_appended_exactly_once(
    spark, small, output, stop_before_publishing
):
    stop_before_publishing(skip=2)
    with pytest.raises(RuntimeError, match="simulated crash"):
        append_usage_exports(spark, small, output=output)
    new_logs_df = append_usage_exports(spark, small, output=output)
    new_count = assert_matches_reference_sql(new_logs_df, "append_usage_exports", small)
    assert append_usage_exports(spark, small, output=output).isEmpty()
    assert (
        read_stored(spark, f"{output}/usage").count()
        == query(small, "FROM daily_usage_logs").num_rows + new_count
    )
    assert not read_stored(spark, f"{output}/rejected_lines").isEmpty()


def test_validated_run_resumes_without_revalidating_logs(
    spark, awkward, output, stop_before_publishing, monkeypatch
):
    stop_before_publishing(skip=1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        validated_run.validated_scorecard_run(
            spark, awkward, output=output, run_id="nightly"
        )
    assert find_release(spark, output) is None

    monkeypatch.setattr(
        validated_run,
        "screen_logs",
        lambda *_: pytest.fail("the logs were screened again"),
    )
    scorecard_df = validated_run.validated_scorecard_run(
        spark, awkward, output=output, run_id="nightly"
    )
    assert_matches_reference_sql(scorecard_df, "validated_scorecard_run", awkward)

    release_dir = get_current_release(spark, output).folder
    violation_counts = dict(rows(spark.read.parquet(f"{release_dir}/offenders")))
    (duplicate_count,) = query(
        awkward, "SELECT count(*) - count(DISTINCT log_id) FROM daily_usage_logs"
    )[0].to_pylist()
    quarantined_dfs = (
        spark.read.parquet(f"{release_dir}/quarantined_{kind}")
        for kind in ("logs", "contracts")
    )
    reasons = [text for df in quarantined_dfs for (text,) in rows(df, "reasons")]
    assert {"orphaned_usage,negative_usage", "contract_dates,negative_commit"} <= set(
        reasons
    )
    quarantine_counts = Counter(name for text in reasons for name in text.split(","))
    assert violation_counts == {"repeated_log": duplicate_count, **quarantine_counts}
    assert set(violation_counts) == set(validated_run.CHECKS)


def test_reused_run_id_publishes_new_usage(spark, make_tables, output):
    for credits, activated_arr in [(1.0, 0), (500.0, 1000)]:
        source = make_tables(
            **ONE_ACCOUNT, daily_usage_logs=[log("A", ANCHOR, credits)]
        )
        scorecard_df = validated_run.validated_scorecard_run(
            spark, source, output=output, run_id="nightly"
        )
        assert rows(scorecard_df, "credits_consumed_90d", "activated_arr") == [
            (credits, activated_arr)
        ]


def test_refresh_handles_partial_duplicate_and_cumulative_batches(
    spark, make_tables, output, stop_before_publishing
):
    on_time, first_late, second_late = (
        log("A", "2026-12-01", *args) for args in [(10.0, 1), (100.0, 40), (50.0, 41)]
    )
    commit_increase = (
        1,
        datetime(2027, 1, 2),
        "upsert",
        *contract("C", "A", "2026-01-01", ANCHOR, commit=3000.0),
    )

    def refresh(logs, changes=()):
        source = make_tables(
            **ONE_ACCOUNT, daily_usage_logs=logs, contract_changes=changes
        )
        result_df = scorecard_incremental_refresh(spark, source, output=output)
        return rows(result_df, "credits_consumed_90d", "total_contracted_arr")

    assert refresh([on_time, first_late], [commit_increase]) == [(110, 3000)]
    stop_before_publishing(skip=1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        refresh([second_late])
    assert refresh([second_late]) == [(160, 3000)]
    release = get_current_release(spark, f"{output}/{ANCHOR}")
    assert refresh([on_time, first_late, second_late], [commit_increase]) == [
        (160, 3000)
    ]
    assert get_current_release(spark, f"{output}/{ANCHOR}") == release
