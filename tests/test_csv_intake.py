"""Tests for CSV ingestion from batch deliveries and drop folders. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from revpulse.plans.delivery import apply_csv_delivery
from revpulse.sources.releases import get_current_release, find_release
from revpulse.sources.schemas import CSV_SCHEMAS, LOG_COLUMNS
from revpulse.sources.stored import StoredTable, read_stored
from revpulse.streaming.csv_drops import stream_csv_usage_drops
from tests.comparison import rows
from tests.datasets import ANCHOR, account, contract, day, log, make_full_year_customers
from tests.feeds import running, touch


def drop(drop_dir: Path, file_name: str, *lines: str) -> None:
    drop_dir.mkdir(exist_ok=True)
    (drop_dir / file_name).write_text("\r\n".join([",".join(LOG_COLUMNS), *lines]))
    touch(drop_dir / file_name)


def test_delivery_is_merged_validated_and_idempotent(
    spark, make_tables, output, stop_before_publishing, caplog
):
    existing_log = log("A", ANCHOR, 100.0)
    source = make_tables(
        accounts=[account("A")],
        contracts=[contract("C", "A", "2026-01-01", "2027-12-31")],
        daily_usage_logs=[existing_log],
        account_health=[("Red", "A", ANCHOR, None)],
    )
    records = {
        "csm_rep": ["R,Ada,EMEA,Enterprise"],
        "accounts": ["A,First,,", "A,Renamed,,R", "B,Newcomer,,"],
        "contracts": ["D,B,2027-01-10,2027-01-01,-5,1", "E,B,2027-02-30,,,"],
        "daily_usage_logs": [
            f"{existing_log[0]},A,2026-12-31,999",
            "new,A,2027-01-14,50",
            "odd,TRIAL,2027-01-14,-1",
        ],
        "account_health": [
            "Red,A,2026-12-31,",
            "Green,A,2027-01-14,",
            "Green,A,2027-01-14,",
        ],
    }
    lines = [
        (name, "f.csv", line_no, text)
        for name, texts in records.items()
        for line_no, text in enumerate(texts, start=2)
    ]
    delivery = make_tables(
        csv_lines=[(line_id, *line) for line_id, line in enumerate(lines)]
    )

    apply_csv_delivery(spark, source, output=output)
    for files_published in (2, 7):
        stop_before_publishing(skip=files_published)
        with pytest.raises(RuntimeError, match="simulated crash"):
            apply_csv_delivery(spark, source, delivery=delivery, output=output)
        assert [
            read_stored(spark, f"{output}/{name}").count() for name in CSV_SCHEMAS
        ] == [0, 1, 1, 1, 1]
        assert rows(read_stored(spark, f"{output}/snapshot"), "activation_status") == [
            ("Unactivated",)
        ]

    releases = []
    for _ in range(2):
        assert rows(
            apply_csv_delivery(spark, source, delivery=delivery, output=output)
        ) == [
            (
                "A",
                "Renamed",
                "EMEA",
                False,
                "Unactivated",
                "Activated",
                "C",
                1000,
                150,
                "Green",
            ),
            ("B", "Newcomer", None, True, "Absent", "Absent", None, None, None, None),
        ]
        releases.append(
            [get_current_release(spark, f"{output}/{name}") for name in CSV_SCHEMAS]
        )
    assert releases[0] == releases[1]
    assert [read_stored(spark, f"{output}/{name}").count() for name in CSV_SCHEMAS] == [
        1,
        2,
        2,
        3,
        2,
    ]
    assert rows(
        read_stored(spark, f"{output}/rejected_lines"), "line_no", "reason"
    ) == [(3, "bad_value")]
    for message in (
        "(1 unknown account ids: 'TRIAL')",
        "contract_dates failed",
        "_commit failed",
        "e_usage failed",
    ):
        assert message in caplog.text


def test_later_file_name_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, output, stop_before_publishing
):
    drop_dir = tmp_path / "drops"
    drop(
        drop_dir,
        "b!.csv",
        "L1,A,2026-01-01,0.1",
        "L2,A,2026-01-02,5",
        "L3,A,2026-01-01,9",
        "L3,A,2026-01-01,0.2",
    )
    assert rows(
        stream_csv_usage_drops(spark, drop_dir, output=output), "logs", "credits"
    ) == [(1, 5), (2, 0.3)]

    drop(drop_dir, "b .csv", "L1,A,2026-01-01,777", 'L9,"A,2026-01-01,1')
    drop(drop_dir, "c.csv", "L2,,2026-01-02,5", "L3,B,2026-02-01,", "")
    drop(drop_dir, "c.csv.bak", "L7,A,2026-01-01,1000")
    for completed_writes in (4, 2, 0):
        stop_before_publishing(skip=completed_writes)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            stream_csv_usage_drops(spark, drop_dir, output=output)
    totals = rows(stream_csv_usage_drops(spark, drop_dir, output=output))
    assert totals == [("A", day("2026-01-01"), 1, 0.1), ("B", day("2026-02-01"), 1, 0)]
    ((path, *rejection),) = rows(
        read_stored(spark, f"{output}/rejected_lines"), "file_name", "line_no", "reason"
    )
    assert (Path(path).name, *rejection) == ("b .csv", 3, "bad_shape")


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_last_line_across_input_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    drop(
        tmp_path,
        "usage.csv",
        *(f"L,A,2026-01-01,{credits}" for credits in range(900, 0, -1)),
    )
    assert rows(stream_csv_usage_drops(spark, tmp_path), "logs", "credits") == [(1, 1)]


def test_delivery_accepts_directory_of_csv_files(spark, make_tables, tmp_path):
    drop(tmp_path, "Daily_Usage_Logs.csv", "L,A,2026-12-31,150")
    statuses_df = apply_csv_delivery(
        spark,
        make_tables(**make_full_year_customers("A")),
        delivery=str(tmp_path),
        anchor=ANCHOR,
    )
    assert rows(statuses_df, "status_before", "status_after") == [
        ("Unactivated", "Activated")
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_overwritten_file_replaces_its_records_including_large_values(
    spark, tmp_path, output
):
    drop_dir = tmp_path / "drops"
    file_name = "b [50%+].csv"
    drop(drop_dir, "a.csv", "L2,A,2026-01-01,0.2")
    drop(
        drop_dir,
        file_name,
        "L1,A,2026-01-01,10",
        f"L2,A,2026-01-01,{10**30}",
        "L3,B,2026-01-01,1",
    )
    (drop_dir / "empty at first.csv").touch()
    assert rows(
        stream_csv_usage_drops(spark, drop_dir, output=output), "logs", "credits"
    ) == [(1, 1), (2, 1e30)]

    drop(drop_dir, file_name, "L1,A,2026-01-01,99.1", "L3,B")
    drop(drop_dir, "empty at first.csv", "L4,C,2026-01-01,4")
    for _ in range(2):
        totals_df = stream_csv_usage_drops(spark, drop_dir, output=output)
        assert rows(totals_df, "account_id", "logs", "credits") == [
            ("A", 2, 99.3),
            ("C", 1, 4),
        ]
        assert get_current_release(spark, f"{output}/days").number == 2
    assert rows(read_stored(spark, f"{output}/rejected_lines"), "line_text") == [
        ("L3,B",)
    ]


def test_incremental_load_reads_only_affected_month_partitions(
    spark, tmp_path, output, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    drop_dir = tmp_path / "drops"
    months_read = []
    original_read = StoredTable.read

    def spy_read(table, months=None):
        if table.path.endswith("/records"):
            months_read.append(months)
        return original_read(table, months)

    def ingest_and_get_totals(file_name: str, *lines: str) -> list[tuple]:
        months_read.clear()
        drop(drop_dir, file_name, *lines)
        return rows(
            stream_csv_usage_drops(spark, drop_dir, output=output).filter(
                "account_id = 'A'"
            ),
            "date",
            "credits",
        )

    monkeypatch.setattr(StoredTable, "read", spy_read)
    history = [f"H{month},B,2026-{month:02}-01,1" for month in range(1, 13)]
    ingest_and_get_totals("a.csv", *history, "L1,A,2026-03-05,1", "L2,A,,2")
    assert ingest_and_get_totals("b.csv", "L3,A,2026-12-01,3") == [
        (day("2026-03-05"), 1),
        (day("2026-12-01"), 3),
    ]
    assert months_read == [set()]

    # L4 arrives in an overwritten file, which the streaming source skips. The undated L2 supersedes the L2 in 0.csv.
    assert ingest_and_get_totals("b.csv", "L4,A,2026-06-01,4") == [
        (day("2026-03-05"), 1),
        (day("2026-06-01"), 4),
    ]
    drop(drop_dir, "0.csv", "L2,A,2026-12-02,200")
    assert ingest_and_get_totals(
        "c.csv", "L1,A,2026-12-02,10", "L4,A,2026-12-02,40"
    ) == [(day("2026-12-02"), 50)]
    assert months_read == [{"2026-03-01", "2026-06-01", "2026-12-01", None}]


def test_running_stream_detects_overwritten_file(spark, tmp_path, output):
    drop_dir = tmp_path / "drops"
    drop(drop_dir, "usage.csv", "L,A,2026-01-01,10")
    with running(
        spark,
        lambda: stream_csv_usage_drops(
            spark, drop_dir, output=output, every="1 second"
        ),
    ) as wait_until:
        wait_until(lambda: find_release(spark, f"{output}/days"))
        drop(drop_dir, "usage.csv", "L,A,2026-01-01,99")
        wait_until(
            lambda: rows(read_stored(spark, f"{output}/days"), "logs", "credits")
            == [(1, 99)]
        )
