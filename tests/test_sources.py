"""Tests for the supported input table sources and their error reporting."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from revpulse.errors import ConfigurationError, MissingInputError, SchemaMismatchError
from revpulse.plans.audits import dataset_audit
from revpulse.plans.contracts import merge_contract_islands
from revpulse.plans.dashboard import snapshot_master
from revpulse.plans.ingest import export_source_csv, load_csv_exports, read_load
from revpulse.plans.triage import triage_table
from revpulse.plans.validated_run import validated_scorecard_run
from revpulse.sources.releases import get_current_release, publish
from revpulse.sources.schemas import CSV_SCHEMAS, LOG_COLUMNS
from revpulse.sources.scratch import resolve_output_folder, get_checkpoint_folder
from revpulse.sources.tables import CatalogTables, CsvTables, FrameTables, ParquetTables
from tests import datasets
from tests.comparison import assert_matches_reference_sql, rows
from tests.datasets import day


def test_jobs_run_on_csv_export(spark, five_accounts, output):
    export_source_csv(spark, five_accounts, output=output)
    exported = CsvTables(spark, get_current_release(spark, output).folder)
    assert_matches_reference_sql(
        snapshot_master(spark, exported), "snapshot_master", five_accounts
    )


def test_csv_reader_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "CSM_Rep_data.csv").write_bytes(
        b'csm_id,name,region,segment\r\nCSM-1,"Doe, J.",EMEA,Enterprise\r\n'
    )
    assert rows(CsvTables(spark, tmp_path).reps) == [
        ("CSM-1", "Doe, J.", "EMEA", "Enterprise")
    ]


def test_csv_tables_resolve_common_file_names(spark, tmp_path):
    names = [
        "csm_rep_data",
        "accounts_data",
        "Contracts",
        "Daily_Usage_Logs",
        "account_health_data",
    ]
    for name, schema in zip(names, CSV_SCHEMAS.values(), strict=True):
        (tmp_path / f"{name}.csv").write_text(
            ",".join(schema.names) + "\nkey" + "," * (len(schema) - 1)
        )
    assert [CsvTables(spark, tmp_path)[table].first()[0] for table in CSV_SCHEMAS] == [
        "key"
    ] * 5


def test_csv_tables_ignore_backups_and_reject_ambiguous_files(spark, tmp_path):
    text = (
        ",".join(CSV_SCHEMAS["contracts"].names)
        + "\nC1,A,2026-01-01,2026-12-31,1000,10\n"
    )
    for name in ("contracts.csv", "contracts.csv.bak", "contracts_old.csv"):
        (tmp_path / name).write_text(text)
    islands = merge_contract_islands(spark, CsvTables(spark, tmp_path))
    assert rows(islands, "total_commit_dollars", "contracts_in_island") == [(1000, 1)]
    (tmp_path / "Contracts_Data.csv").write_text(text)
    with pytest.raises(
        ConfigurationError, match="Contracts_Data.csv and contracts.csv"
    ):
        merge_contract_islands(spark, CsvTables(spark, tmp_path))


def test_usage_csv_is_splittable_and_accounts_csv_supports_multiline(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "10k")
    lines = [",".join(LOG_COLUMNS), *(f"LOG-{i},A,2026-01-01,1" for i in range(2000))]
    (tmp_path / "daily_usage_logs.csv").write_text("\n".join(lines))
    (tmp_path / "accounts.csv").write_text(
        'account_id,company_name,industry,rep_id\nA,"Two\nLines",,\n'
    )
    tables = CsvTables(spark, tmp_path)
    partition_sizes = [
        size for _, size in tables.usage.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 3
    assert sum(partition_sizes) == 2000
    assert rows(tables.accounts, "company_name") == [("Two\nLines",)]


@pytest.mark.usefixtures("without_broadcasts")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    for name, line_count in [("accounts_1.csv", 900), ("contracts_1.csv", 3)]:
        (tmp_path / name).write_text(
            "".join(f"{line_no},,,\n" for line_no in range(1, line_count + 1))
        )
    tables = CsvTables(
        spark,
        tmp_path,
        {name: [tmp_path / f"{name}_1.csv"] for name in ("accounts", "contracts")},
    )
    assert all(
        text == f"{line_no},,,"
        for line_no, text in rows(tables["csv_lines"], "line_no", "line_text")
    )
    load_counts = rows(
        load_csv_exports(spark, tables), "dataset", "loaded", "bad_shape"
    )
    assert load_counts == [("accounts", 899, 0), ("contracts", 0, 2)]


def test_triage_runs_without_pinned_accounts_table(spark, make_tables):
    source = make_tables(**{**datasets.five_accounts(), "pinned_accounts": None})
    assert rows(triage_table(spark, source), "position", "account") == [
        (1, "Silent"),
        (2, "Burst"),
    ]


def test_jobs_run_on_catalog_tables_and_dataframes(spark, five_accounts):
    dfs = {name: ParquetTables(spark, five_accounts)[name] for name in CSV_SCHEMAS}
    spark.sql("CREATE DATABASE raw")
    for name, df in dfs.items():
        df.write.saveAsTable(f"raw.{name}")
    for tables in (CatalogTables(spark, "raw"), FrameTables(spark, **dfs)):
        tables.verify(*dfs)
        assert_matches_reference_sql(
            snapshot_master(spark, tables), "snapshot_master", five_accounts
        )


def test_error_lists_all_missing_inputs(spark, make_tables):
    with pytest.raises(MissingInputError, match="contracts, daily_usage_logs"):
        dataset_audit(spark, make_tables(contracts=None, daily_usage_logs=None))


def test_schema_mismatch_raises_when_validation_is_enabled(spark, make_tables, output):
    source = make_tables()
    pq.write_table(
        pa.table({"account_id": [1], "company_name": ["A"]}),
        Path(source, "accounts.parquet"),
    )
    with pytest.raises(
        SchemaMismatchError,
        match="account_id should be string but is bigint.*rep_id .* is missing",
    ):
        validated_scorecard_run(spark, source, output=output)
    assert not Path(output).exists()
    with pytest.raises(SchemaMismatchError):
        dataset_audit(spark, ParquetTables(spark, source, check_schemas=True))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(alphabet='a ,"\\\r\n\t#\0\ufeffé😀') | st.none(), min_size=50))
@example(["\\", '\\"', '""', "\r", "\r\n", "\n\r", '"\0', " ", "null", "a" * 20_000])
def test_csv_round_trip_preserves_text(spark, texts):
    records = [(text, i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(records, "a string, n int, b string")
    round_trip_df = publish(
        spark, resolve_output_folder(spark, None, "csv-trip"), {"texts": df}, "csv"
    )["texts"]
    assert rows(round_trip_df, "n", "a", "b") == [
        (i, text or None, text or None) for i, text in enumerate(texts)
    ]


def test_load_writes_typed_tables_and_rejected_lines(spark, small, output):
    summary = load_csv_exports(spark, small, output=output).collect()
    loaded = read_load(spark, output)
    for name, schema in CSV_SCHEMAS.items():
        assert loaded[name].schema == schema
        assert loaded[name].count() == sum(
            row.loaded for row in summary if row.dataset == name
        )
    rejected_df = loaded["rejected_lines"]
    assert rejected_df.columns == [
        "dataset",
        "file_name",
        "line_no",
        "reason",
        "line_text",
    ]
    assert (
        rejected_df.count()
        == sum(row.bad_shape + row.bad_value + row.no_key for row in summary)
        > 0
    )


def test_load_reports_missing_datasets(spark, make_tables, caplog):
    source = make_tables(
        csv_lines=[
            (i, name, "f.csv", 1, "header")
            for i, name in enumerate(CSV_SCHEMAS)
            if i > 1
        ]
    )
    with pytest.raises(MissingInputError, match="for: csm_rep, accounts$"):
        load_csv_exports(spark, source, require_all=True)
    assert load_csv_exports(spark, source).count() == 3
    assert "for: csm_rep, accounts" in caplog.text


def test_output_folder_defaults_to_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert resolve_output_folder(spark, None, "job").startswith(f"{tmp_path}/")


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
