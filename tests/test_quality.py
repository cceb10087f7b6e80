"""Tests for the data quality checks."""

import pytest

from revpulse.errors import DataQualityError
from revpulse.plans import quality, quarantine
from revpulse.sources.releases import get_current_release
from revpulse.sources.tables import ParquetTables
from tests.comparison import rows
from tests.datasets import ANCHOR, account, days_before_anchor, contract, log

ASSERTIONS = [
    quality.dq_orphaned_usage,
    quality.dq_rogue_usage,
    quality.dq_shelfware,
    quality.dq_invalid_values,
    quality.dq_report,
]


@pytest.fixture
def clean(make_tables):
    contracts = [contract("C", "A", "2026-01-01", ANCHOR, commit=60_000.0)]
    return make_tables(
        accounts=[account("A")],
        contracts=contracts,
        daily_usage_logs=[log("A", ANCHOR, 0.0)],
    )


@pytest.fixture
def one_fault_of_each_kind(make_tables):
    return make_tables(
        accounts=[account("A"), account("unused")],
        contracts=[
            contract("negative", "A", "2026-01-01", ANCHOR, commit=-1.0),
            contract("one-day", "A", ANCHOR, ANCHOR),
            contract("large", "unused", "2026-01-01", ANCHOR, commit=50_000.01),
        ],
        daily_usage_logs=[
            log("a", ANCHOR, 1.0),
            log("A", days_before_anchor(-95), 1.0),
            log("A", ANCHOR, -1.0),
        ],
    )


@pytest.mark.parametrize("assertion", ASSERTIONS)
def test_strict_checks_raise_only_on_violations(
    spark, clean, one_fault_of_each_kind, assertion
):
    assertion(spark, clean, strict=True)
    with pytest.raises(DataQualityError, match="failed: 1 "):
        assertion(spark, one_fault_of_each_kind, strict=True)


def test_failed_check_does_not_stop_remaining_checks(
    spark, one_fault_of_each_kind, caplog
):
    report_df = quality.dq_report(spark, one_fault_of_each_kind)
    assert rows(report_df) == [(name, 1, False) for name in sorted(quality.OFFENDERS)]
    assert all(f"{name} failed: 1 " in caplog.text for name in quality.OFFENDERS)


@pytest.mark.parametrize(
    ("assertion", "order"),
    [
        (quality.dq_orphaned_usage, ["unknown_account_id", "date"]),
        (quality.dq_rogue_usage, ["account_id", "usage_date"]),
    ],
)
def test_violations_are_sorted_by_account_and_date(spark, awkward, assertion, order):
    violations_df = assertion(spark, awkward)
    assert [
        tuple(row[name] for name in order) for row in violations_df.collect()
    ] == rows(violations_df, *order)


def test_shelfware_is_sorted_by_commit_descending(spark, medium):
    commits = [
        row.total_active_commit_dollars
        for row in quality.dq_shelfware(spark, medium).collect()
    ]
    assert commits == sorted(commits, reverse=True)


def test_quarantine_split_preserves_every_log(spark, awkward, output):
    quality.quarantine_split(spark, awkward, output=output)
    clean_df, quarantined_df = quarantine.read_quarantine(spark, output)
    assert rows(clean_df.union(quarantined_df)) == rows(
        ParquetTables(spark, awkward).usage
    )
    assert rows(quarantined_df, "log_id") == rows(
        quality.dq_orphaned_usage(spark, awkward), "log_id"
    )
    assert all(
        f"{get_current_release(spark, output).folder}/side=" in path
        for path in clean_df.inputFiles()
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_count_only_checks_log_same_results_as_row_level_checks(
    spark, request, caplog, data
):
    source = request.getfixturevalue(data)
    caplog.set_level("INFO", quality.log.name)
    quality.dq_orphaned_usage(spark, source)
    quality.dq_invalid_values(spark, source)
    quality.report_orphans_and_values(ParquetTables(spark, source))
    assert len(caplog.messages) == 8
    assert caplog.messages[4:] == caplog.messages[:4]


def test_error_message_counts_unknown_ids_and_lists_most_frequent(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(quality, "NAMED_IDS", 2)
    source = make_tables(
        daily_usage_logs=[
            log(account_id, ANCHOR, 1.0) for account_id in ("X", "Z", "Z", "Y")
        ]
    )
    with pytest.raises(DataQualityError) as exc_info:
        quality.dq_orphaned_usage(spark, source, strict=True)
    assert str(exc_info.value).endswith(
        "4 usage logs belong to no account (3 unknown account ids: 'Z', 'X', ...)"
    )
