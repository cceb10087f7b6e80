"""Tests for the command-line interface."""

import pytest

from revpulse.cli import build_parser, main
from revpulse.jobs import JOBS
from revpulse.sources.stored import read_stored
from tests.comparison import rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for argv in [["--help"], *([name, "--help"] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
    assert "--grace-days" in capsys.readouterr().out


def test_options_are_passed_to_job_and_view_shows_latest_result(
    spark, five_accounts, output, tmp_path
):
    command = [
        "account_health_scorecard",
        five_accounts,
        "--save",
        str(tmp_path / "saved"),
        "--view",
        "scorecard",
    ]
    options = [
        "--anchor",
        "2026-10-31",
        "--window-days",
        "30",
        "--gate-pct",
        "100",
        "--output",
        output,
    ]
    assert main(command) == main([*command, *options]) == 0
    assert rows(
        read_stored(spark, output).filter("activated_arr > 0"), "account_id"
    ) == [("A2",)]
    assert rows(spark.table("scorecard")) == rows(read_stored(spark, output))


def test_list_and_mapping_options(spark, five_accounts, output):
    scenario_args = ["--windows", "90", "--gates", "30", "50", "--graces", "0"]
    assert (
        main(
            [
                "gate_sensitivity",
                five_accounts,
                *scenario_args,
                "--save",
                f"{output}/gates",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(f"{output}/gates"), "gate_pct", "activated_accounts"
    ) == [(30, 3), (50, 2)]
    assert (
        main(
            [
                "cohort_split",
                five_accounts,
                "--shares",
                "trial=40",
                "--save",
                f"{output}/cohorts",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{output}/cohorts").groupBy("cohort").count()) == [
        ("rest", 3),
        ("trial", 2),
    ]


def test_exit_code_distinguishes_failed_check_from_missing_input(
    five_accounts, tmp_path, capsys, caplog
):
    assert main(["dq_invalid_values", five_accounts, "--strict"]) == 0
    assert main(["dq_report", five_accounts, "--strict"]) == 1
    assert "orphaned_usage failed: 1 " in caplog.text
    assert main(["dq_orphaned_usage", five_accounts, "--strict"]) == 1
    assert "STRAY" in capsys.readouterr().out
    assert main(["dataset_audit", str(tmp_path)]) == 2
    assert "missing input" in capsys.readouterr().err
