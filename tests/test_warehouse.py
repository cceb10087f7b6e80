"""Tests for reading and building tables in the session catalog."""

import uuid

import pytest
from pyspark.sql.functions import raise_error

from revpulse.cli import main
from revpulse.errors import (
    ConfigurationError,
    DataQualityError,
    MissingInputError,
    SchemaMismatchError,
)
from revpulse.plans.scorecards import account_health_scorecard
from revpulse.plans.warehouse import CHECKS, SCORECARD, warehouse_build
from revpulse.sources import catalog
from revpulse.sources.catalog import TableSpec, create_namespace, replace_tables
from revpulse.sources.tables import CatalogTables, ParquetTables
from revpulse.streaming.ledger import stream_usage_ledger
from tests.comparison import assert_matches_reference_sql, get_physical_plan, rows
from tests.datasets import day

TABLE_MAPPING = {
    "accounts": "customers",
    "csm_rep": "managers",
    "contracts": "deals",
    "daily_usage_logs": "meters.readings",
}
COLUMN_MAPPING = {
    "account_id": "Customer.Key",
    "daily_usage_logs.account_id": "tenant",
    "date": "used on",
}


@pytest.fixture(scope="module")
def crm(spark, five_accounts):
    """Save the five-account dataset across two databases with custom table and column names."""
    for database in ("crm", "meters"):
        create_namespace(spark, database)
    tables = CatalogTables(spark, "crm", TABLE_MAPPING, COLUMN_MAPPING)
    for name in TABLE_MAPPING:
        renames = {
            "account_id": "tenant" if name == "daily_usage_logs" else "customer.key",
            "date": "used on",
        }
        ParquetTables(spark, five_accounts)[name].withColumnsRenamed(
            renames
        ).write.saveAsTable(tables.stored_name(name))
    return tables


@pytest.fixture
def marts(spark, tmp_path):
    name = f"marts_{uuid.uuid4().hex}"
    create_namespace(spark, name, str(tmp_path / "the team's marts"))
    return name


def list_table_names(spark, database: str) -> list[str]:
    return [
        name
        for (name,) in rows(
            spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary"),
            "tableName",
        )
    ]


def test_scorecard_and_stream_use_table_and_column_mappings(spark, crm, five_accounts):
    crm.verify(*TABLE_MAPPING)
    assert_matches_reference_sql(
        account_health_scorecard(spark, crm), "account_health_scorecard", five_accounts
    )
    assert_matches_reference_sql(
        stream_usage_ledger(spark, crm), "stream_usage_ledger", five_accounts
    )


def test_errors_report_missing_tables_and_invalid_mappings(spark, crm):
    with pytest.raises(MissingInputError, match="crm.clients, crm.csm_rep"):
        warehouse_build(spark, CatalogTables(spark, "crm", {"accounts": "clients"}))
    with pytest.raises(
        SchemaMismatchError, match="crm.customers has no column client_key"
    ):
        warehouse_build(
            spark,
            CatalogTables(spark, "crm", TABLE_MAPPING, {"account_id": "client_key"}),
        )
    with pytest.raises(ConfigurationError, match="accounts.date, acounts"):
        CatalogTables(spark, "crm", {"acounts": "customers"}, {"accounts.date": "day"})


def test_build_creates_external_tables_and_rebuild_replaces_them(
    spark, crm, five_accounts, marts, caplog
):
    caplog.set_level("INFO", "revpulse")
    with pytest.raises(DataQualityError, match="orphaned_usage failed: 1 "):
        warehouse_build(
            spark, crm, namespace=marts, anchor=day("2026-03-31"), strict=True
        )
    assert "shelfware_zero_usage passed" in caplog.text
    assert spark.table(f"{marts}.dq_shelfware").isEmpty()

    findings = warehouse_build(spark, crm, namespace=marts)
    assert rows(findings.filter("shelfware OR NOT known")) == [
        ("A3", True, "AMER", 300_000, 0, 0, 0, True),
        ("STRAY", False, None, None, None, 1, 0, False),
    ]
    assert list_table_names(spark, marts) == [SCORECARD, *CHECKS]
    for name in list_table_names(spark, marts):
        assert spark.catalog.getTable(f"{marts}.{name}").tableType == "EXTERNAL"
        assert_matches_reference_sql(
            spark.table(f"{marts}.{name}"), name, five_accounts
        )


def test_join_on_account_id_does_not_shuffle_bucketed_scorecard(
    spark, configure, five_accounts, marts
):
    warehouse_build(spark, five_accounts, namespace=marts)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.table(f"{marts}.{SCORECARD}").join(
        ParquetTables(spark, five_accounts).contracts, "account_id"
    )
    assert (get_physical_plan(joined_df).count("Exchange"), joined_df.count()) == (1, 6)
    assert "Bucketed: true" in get_physical_plan(joined_df)


def test_failed_write_or_switch_preserves_existing_tables(spark, marts, monkeypatch):
    def make_table_specs(version: int, **extra_dfs) -> list[TableSpec]:
        version_df = spark.range(version, version + 1)
        dfs = {
            "same": version_df,
            "reshaped": version_df.toDF(f"column_{version}"),
            **extra_dfs,
        }
        return [TableSpec(f"{marts}.{name}", df) for name, df in dfs.items()]

    def collect_table_rows() -> dict[str, list[tuple]]:
        return {
            name: rows(spark.table(f"{marts}.{name}"))
            for name in list_table_names(spark, marts)
        }

    def failing_switch(spark, name, *args):
        assert not name.endswith("last"), "simulated crash"
        original_switch(spark, name, *args)

    replace_tables(make_table_specs(1))
    with pytest.raises(Exception, match="simulated task failure"):
        replace_tables(
            make_table_specs(
                2,
                broken=spark.range(1).filter(
                    raise_error("simulated task failure").isNull()
                ),
            )
        )
    original_switch = catalog._switch
    monkeypatch.setattr(catalog, "_switch", failing_switch)
    with pytest.raises(AssertionError, match="simulated crash"):
        replace_tables(make_table_specs(3, new=spark.range(1), last=spark.range(1)))
    assert collect_table_rows() == {"reshaped": [(1,)], "same": [(1,)]}
    replace_tables(make_table_specs(4))
    assert collect_table_rows() == {"reshaped": [(4,)], "same": [(4,)]}


def test_replace_tables_rejects_managed_table(spark, crm):
    with pytest.raises(ConfigurationError, match="crm.customers exists"):
        replace_tables([TableSpec("crm.customers", spark.range(1))])


def test_cli_applies_name_mappings_and_builds_table(spark, crm, five_accounts, marts):
    table_args, column_args = (
        [f"{name}={stored_name}" for name, stored_name in mapping.items()]
        for mapping in (TABLE_MAPPING, COLUMN_MAPPING)
    )
    source_args = [
        "crm",
        "--source-format",
        "catalog",
        "--bind-table",
        *table_args,
        "--bind-column",
        *column_args,
    ]
    assert (
        main(
            [
                "account_health_scorecard",
                *source_args,
                "--table",
                f"{marts}.scores",
                "--bucket-by",
                "account_id",
            ]
        )
        == 0
    )
    assert_matches_reference_sql(
        spark.table(f"{marts}.scores"), "account_health_scorecard", five_accounts
    )
