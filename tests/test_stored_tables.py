"""Tests that writes to stored tables are atomic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from revpulse.errors import MissingInputError
from revpulse.sources import files, stored
from revpulse.sources.releases import get_current_release, new_release
from revpulse.sources.stored import StoredTable, read_stored
from tests.comparison import rows
from tests.datasets import day

JANUARY = day("2026-01-01")
FEBRUARY = day("2026-02-01")


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id string, month date, amount int"
    ).coalesce(1)


def test_read_before_first_write_reports_missing_path(spark, output):
    with pytest.raises(MissingInputError, match=output):
        read_stored(spark, output)


def test_failed_write_leaves_table_unchanged(spark, frame, output):
    table = StoredTable(spark, output)
    table.replace(frame(("a", JANUARY, 1)))
    with pytest.raises(Exception, match="simulated task failure"):
        table.replace(
            frame(("b", JANUARY, 2)).filter(
                raise_error("simulated task failure").isNull()
            )
        )
    assert rows(table.read()) == [("a", JANUARY, 1)]
    table.replace(frame(("c", JANUARY, 3)))
    assert rows(table.read()) == [("c", JANUARY, 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, frame, output):
    table = StoredTable(spark, output)
    table.replace(frame(("a", JANUARY, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", lit(2)))
    assert (rows(snapshot_df, "amount"), rows(table.read(), "amount")) == (
        [(1,)],
        [(2,)],
    )
    assert [Path(folder).name for folder in table.unused_folders()] == ["version=1"]


def test_latest_release_is_current(spark, output):
    for attempt in range(1, 13):
        with new_release(spark, output) as release:
            release.notes["attempt"] = attempt
    assert get_current_release(spark, output).notes == {"attempt": 12}


def test_concurrent_runs_publish_only_first_commit(spark, output):
    with pytest.raises(FileExistsError), new_release(spark, output), new_release(
        spark, output
    ) as inner_release:
        inner_release.notes["run"] = "faster"
    assert get_current_release(spark, output).notes == {"run": "faster"}


def test_multi_table_transaction_hides_uncommitted_writes(spark, frame, output):
    first, second = tables = StoredTable(spark, f"{output}/first"), StoredTable(
        spark, f"{output}/second"
    )
    first.append(frame(("a", JANUARY, 1)))
    with pytest.raises(RuntimeError, match="simulated crash"), StoredTable.together(
        *tables
    ):
        first.append(frame(("b", JANUARY, 2)))
        second.replace(first.read())
        assert (second.read().count(), read_stored(spark, first.path).count()) == (2, 1)
        raise RuntimeError("simulated crash")
    assert (first.read().count(), second.exists()) == (1, False)
    with StoredTable.together(*tables):
        second.replace(first.read())
    assert [rows(read_stored(spark, table.path), "id") for table in tables] == [
        [("a",)],
        [("a",)],
    ]


def test_replace_partitions_preserves_other_partitions(spark, frame, output):
    table = StoredTable(spark, output, partition="month")
    table.replace(frame(("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", None, 3)))
    table.replace_partitions(frame(("d", FEBRUARY, 4)), [FEBRUARY])
    assert rows(read_stored(spark, output)) == [
        ("a", JANUARY, 1),
        ("c", None, 3),
        ("d", FEBRUARY, 4),
    ]
    assert table.missing_partitions([JANUARY, day("2026-03-01")]) == [day("2026-03-01")]
    assert rows(table.read([None])) == [("c", None, 3)]
    assert len(table.read([FEBRUARY]).inputFiles()) == 1


def test_append_is_idempotent_per_batch_id(spark, frame, output):
    table = StoredTable(spark, output)
    for batch_id in (0, 0, 1, 1):
        table.append(frame(("a", JANUARY, batch_id)), batch_id)
    assert rows(table.read(), "amount") == [(0,), (1,)]


@pytest.mark.parametrize("partition", [None, "month"])
def test_upserts_and_deletes_match_reference_dict(
    spark, frame, output, monkeypatch, partition
):
    monkeypatch.setattr(stored, "MAX_VERSIONS_PER_PARTITION", 3)
    table = StoredTable(spark, output, key=["id", "month"], partition=partition)
    keys = [
        (row_id, month)
        for row_id in ("a", "b", "", None)
        for month in (JANUARY, FEBRUARY)
    ]
    rng, expected = random.Random(5), {}
    for _ in range(9):
        changes = {key: rng.choice([-1, 1, 2, None]) for key in rng.sample(keys, 3)}
        table.upsert(
            frame(*((*key, amount) for key, amount in changes.items())),
            delete_when=col("amount") < 0,
        )
        expected = {
            key: amount for key, amount in (expected | changes).items() if amount != -1
        }
        actual = rows(read_stored(spark, output))
        assert len(actual) == len(expected)
        assert {(row_id, month): amount for row_id, month, amount in actual} == expected
    assert table.unused_folders()
    assert not [
        path
        for path in table.read().inputFiles()
        for folder in table.unused_folders()
        if f"{folder}/" in path
    ]


def test_repeated_appends_compact_versions_without_listing_releases(
    spark, output, monkeypatch
):
    table = StoredTable(spark, output)
    table.append(spark.range(-200_000, 0, numPartitions=1))
    initial_files = table.read().inputFiles()
    with monkeypatch.context() as patched:
        patched.setattr(
            files,
            "matches_from_last",
            lambda *_: pytest.fail("the releases were listed"),
        )
        for batch_id in range(50):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    current_df = read_stored(spark, output)
    assert rows(current_df.filter("id >= -1")) == [
        (row_id,) for row_id in range(-1, 50)
    ]
    assert len(current_df.inputFiles()) <= stored.MAX_VERSIONS_PER_PARTITION
    assert set(initial_files) < set(current_df.inputFiles())


def test_compacting_recent_versions_preserves_deletes(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "MAX_VERSIONS_PER_PARTITION", 2)
    table = StoredTable(spark, output, key=["id"])
    table.replace(spark.range(50_000))
    for row_id in range(3):
        table.upsert(spark.range(row_id, row_id + 1), delete_when=lit(True))
    assert rows(table.read().filter("id < 4")) == [(3,)]
