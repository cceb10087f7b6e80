"""Tests for audits and contract reports, using small datasets with hand-computed expected results."""

import pytest

from revpulse.plans import audits
from revpulse.plans.contracts import prorate_active_periods
from revpulse.plans.detectors import detect_expansion
from revpulse.plans.quality import dq_keys_and_domains
from tests.comparison import rows
from tests.datasets import ANCHOR, account, contract, day, log


def test_table_inventory(spark, five_accounts):
    assert rows(audits.table_inventory(spark, five_accounts)) == [
        ("account_health", 0, None, None),
        ("accounts", 5, None, None),
        ("contracts", 6, day("2026-01-01"), day("2027-12-14")),
        ("csm_rep", 2, None, None),
        (
            "daily_usage_logs",
            90 + 20 + 90 + 16 + 1,
            day("2026-10-02"),
            day("2026-12-30"),
        ),
    ]


def test_audit_multi_contract_accounts(spark, make_tables):
    contracts = [
        contract("large", "A", "2026-01-01", ANCHOR, 700.0),
        contract("small", "A", ANCHOR, "2027-06-30", 200.0),
        contract("ended", "A", "2026-01-01", "2026-12-30", 900.0),
        contract("only", "B", "2026-01-01", ANCHOR),
        *(contract(key, "C", "2025-01-01", "2025-12-31") for key in ("old", "older")),
    ]
    audit_df = audits.audit_multi_contract_accounts(
        spark, make_tables(contracts=contracts)
    )
    assert rows(audit_df) == [("A", 3, 2, 900, 200), ("C", 2, 0, 0, 0)]


def test_audit_orphan_ids(spark, make_tables):
    mistyped_log = log(" ab ", "2026-03-01", 4.0)
    logs = [
        mistyped_log,
        mistyped_log,
        log(" ab ", "2026-05-01", -1.0),
        log("é", ANCHOR, None),
        log(None, ANCHOR, 2.0),
    ]
    logs.append(log("É", ANCHOR, 1.0))
    source = make_tables(
        accounts=list(map(account, ["aB", "AB", "É"])), daily_usage_logs=logs
    )
    assert rows(audits.audit_orphan_ids(spark, source)) == [
        (None, 1, 2, ANCHOR, ANCHOR, None),
        (" ab ", 3, 7, day("2026-03-01"), day("2026-05-01"), "AB"),
        ("é", 1, 0, ANCHOR, ANCHOR, None),
    ]


def test_audit_never_used(spark, make_tables):
    source = make_tables(
        accounts=[account("A", rep_id="R"), account("bare"), account("pinged")],
        contracts=[
            contract("live", "A", "2026-01-01", ANCHOR, 300.0),
            contract("reversed", "A", "2025-06-01", "2025-01-01", 100.0),
            contract("unpriced", "A", "2026-02-01", ANCHOR, None),
        ],
        daily_usage_logs=[log("pinged", "2020-01-01", None)],
    )
    assert rows(audits.audit_never_used(spark, source)) == [
        ("A", "A Ltd", "R", 3, 200, 300, day("2025-06-01")),
        ("bare", "bare Ltd", None, 0, None, 0, None),
    ]


def test_normalize_rep_ids(spark, make_tables):
    reps = [
        (key, "Ada", "EMEA", "Enterprise") for key in ("R-1", "R_1", "R_2-x", "R-2_x")
    ]
    rep_ids = ["R_1", "R_2_x", "r-1", None]
    source = make_tables(
        csm_rep=reps,
        accounts=[
            account(f"A{index}", rep_id=rep_id) for index, rep_id in enumerate(rep_ids)
        ],
    )
    assert rows(
        audits.normalize_rep_ids(spark, source),
        "account_id",
        "normalized_rep_id",
        "match_kind",
        "csm_id",
    ) == [
        ("A0", "R-1", "exact", "R_1"),
        ("A1", "R-2-x", "normalized", "R-2_x"),
        ("A2", "r-1", "none", None),
        ("A3", None, "none", None),
    ]


def test_edge_case_verification(spark, make_tables):
    source = make_tables(
        accounts=list(map(account, ["burner", "over", "unused", "gone"])),
        contracts=[
            *(
                contract(key, key, "2026-01-01", ANCHOR)
                for key in ("burner", "over", "unused")
            ),
            contract("addition", "unused", "2026-06-01", ANCHOR, 3000.0),
            contract("ended", "gone", "2025-01-01", "2025-12-31"),
        ],
        daily_usage_logs=[
            log("burner", "2026-01-31", 1080.0),
            log("burner", "2026-02-01", 270.0),
            *(
                log("over", f"2026-{month:02}-15", 110.0 + 10 * month)
                for month in range(1, 13)
            ),
            *(
                log("gone", usage_date, 1.0)
                for usage_date in ("2026-03-30", "2026-03-31")
            ),
            *(log(key, ANCHOR, 1.0) for key in (None, "stray")),
        ],
    )
    assert rows(audits.edge_case_verification(spark, source)) == [
        (1, 0.8, 1, 2000, 1, 1.2, 2.3, 1, 2, 1)
    ]


def test_dq_keys_and_domains(spark, make_tables):
    source = make_tables(
        csm_rep=[("R", "Ada", "emea", "Enterprise"), ("S", "Bo", "APAC", None)],
        accounts=[account("A", rep_id="R"), account("B"), account("C")],
        contracts=[
            contract("1", "A", ANCHOR, ANCHOR),
            contract("2", "a", ANCHOR, ANCHOR),
        ],
        daily_usage_logs=[log("A", ANCHOR, 1.0)] * 3 + [log("A", ANCHOR, 1.0)],
        account_health=[
            ("Green", "A", ANCHOR, 1.0),
            ("Green ", "A", ANCHOR, 1.0),
            *[("Red", None, ANCHOR, 1.0)] * 2,
        ],
    )
    assert rows(dq_keys_and_domains(spark, source), "check_name", "row_count") == [
        ("contract_account", 1),
        ("health_account", 2),
        ("health_color", 1),
        ("region", 1),
        ("repeated_log", 3),
        ("repeated_rating", 2),
        ("segment", 1),
        ("unmatched_rep", 2),
    ]


def test_prorate_active_periods(spark, make_tables):
    contracts = [
        contract("before the first window", "A", "2025-01-01", "2025-12-31"),
        contract(
            "reaches one day into the last", "A", "2026-09-21", "2026-10-03", 500.0, 300
        ),
        contract("joins it on that day", "A", "2026-10-03", "2026-10-03", 200.0, 65),
        contract("starts on the last day", "A", ANCHOR, "2027-12-31", 900.0, 730),
    ]
    assert rows(prorate_active_periods(spark, make_tables(contracts=contracts))) == [
        (day("2026-09-30"), "A", 2, 10, 700, 120),
        (ANCHOR, "A", 2, 1, 700, 12),
        (ANCHOR, "A", 3, 1, 900, 24),
    ]


def test_detect_expansion(spark, make_tables):
    contracts = [
        contract("base", "A", "2026-01-01", "2026-06-30", 1000.0),
        contract("inside", "A", "2026-02-01", "2026-02-10", 250.0),
        contract("touching", "A", "2026-06-30", "2026-09-30", 2000.0),
        contract("renewal", "A", "2026-10-01", "2026-10-05", 0.0),
        contract("twin", "A", "2026-10-01", "2026-10-05", 10.0),
    ]
    expansions_df = detect_expansion(spark, make_tables(contracts=contracts))
    assert rows(
        expansions_df, "contract_id", "base_contract_id", "overlap_days", "commit_ratio"
    ) == [
        ("inside", "base", 10, pytest.approx(0.25)),
        ("touching", "base", 1, 2),
        ("twin", "renewal", 5, None),
    ]
