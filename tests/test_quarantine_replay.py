"""Tests for replaying quarantined logs and assigning them to their matching accounts."""

import pytest

from revpulse.plans.quality import quarantine_split
from revpulse.plans.quarantine import (
    read_quarantine,
    read_released,
    replay_quarantined_usage,
)
from revpulse.sources.releases import get_current_release
from tests.comparison import rows
from tests.datasets import ANCHOR, log, make_full_year_customers


def test_interrupted_replay_releases_logs_exactly_once(
    spark, make_tables, output, stop_before_publishing
):
    def read_ids_by_partition() -> list[list[str | None]]:
        return [
            [account_id for (account_id,) in rows(df, "account_id")]
            for df in read_quarantine(spark, output)
        ]

    account_ids = ["Ab", "TWIN", "Twin"]
    mistyped_log = log(" aB ", ANCHOR, 25.0)
    logs = [log("Ab", ANCHOR, 100.0), mistyped_log, mistyped_log]
    logs += [
        log(account_id, ANCHOR, 200.0) for account_id in (None, "\tAb", "new", "twin")
    ]
    source = make_tables(
        **make_full_year_customers(*account_ids), daily_usage_logs=logs
    )
    quarantine_split(spark, source, output=output)
    expected_states = [
        read_ids_by_partition(),
        [["Ab"] * 3, [None, "\tAb", "new", "twin"]],
    ]
    for files_published, expected_ids in enumerate(expected_states):
        stop_before_publishing(skip=files_published)
        with pytest.raises(RuntimeError, match="simulated crash"):
            replay_quarantined_usage(spark, source, output=output)
        assert read_ids_by_partition() == expected_ids

    expected_rows = [
        ("Ab", 3, 2, 50, 150, 1000, 0),
        ("TWIN", 0, 0, 0, 0, 0, 0),
        ("Twin", 0, 0, 0, 0, 0, 0),
    ]
    scorecard_path = f"{output}/scorecard/{ANCHOR}"
    for _ in range(2):
        assert (
            rows(replay_quarantined_usage(spark, source, output=output))
            == expected_rows
        )
        assert get_current_release(spark, scorecard_path).number == 1

    updated_source = make_tables(
        **make_full_year_customers(*account_ids, "New"), daily_usage_logs=None
    )
    expected_rows.insert(1, ("New", 1, 1, 200, 200, 1000, 0))
    assert (
        rows(replay_quarantined_usage(spark, updated_source, output=output))
        == expected_rows
    )
    assert rows(
        spark.read.parquet(get_current_release(spark, scorecard_path).folder),
        "account_id",
    ) == [("New",)]
    released_rows = rows(
        read_released(spark, output), "original_account_id", "account_id"
    )
    assert released_rows == [(" aB ", "Ab"), (" aB ", "Ab"), ("new", "New")]
    assert read_ids_by_partition() == [
        ["Ab", "Ab", "Ab", "New"],
        [None, "\tAb", "twin"],
    ]
