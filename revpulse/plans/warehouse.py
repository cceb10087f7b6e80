"""Build the scorecard and its data quality assertions as warehouse tables."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from revpulse.functions.basics import fill_null
from revpulse.operators.checks import SHELFWARE_COMMIT
from revpulse.operators.frames import union_by_name
from revpulse.operators.reps import with_rep
from revpulse.operators.scorecard import AMOUNTS, IDENTITY, scorecard
from revpulse.plans.quality import (
    orphaned_logs,
    rogue_logs,
    shelfware_accounts,
    with_verdicts,
)
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.catalog import (
    TableSpec,
    create_namespace,
    quote_identifier,
    replace_tables,
)
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.tables import Source, resolve_tables

SCORECARD = "account_health_scorecard"
ORPHANED = "dq_orphaned_usage"
ROGUE = "dq_rogue_usage"
SHELFWARE = "dq_shelfware"

# Maps each assertion table to the check whose violations it stores.
CHECKS = {
    ORPHANED: "orphaned_usage",
    ROGUE: "rogue_out_of_contract_usage",
    SHELFWARE: "shelfware_zero_usage",
}

# Bucket only the tables with one row per account. In log-level tables, one large account could skew a bucket.
_BUCKET_COLUMNS = {SCORECARD: "account_id", SHELFWARE: "account_id"}


def warehouse_build(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str | None = None,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    min_commit: float = SHELFWARE_COMMIT,
    buckets: int | None = None,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Create or replace catalog tables for the scorecard and the violations of its three assertions.

    The tables are ``account_health_scorecard``, ``dq_orphaned_usage``, ``dq_rogue_usage`` and ``dq_shelfware`` in the
    database ``namespace``, by default a new one in the shared folder. Files are written under ``output``, which
    defaults to the database location. To read sources with custom table and column names, pass ``CatalogTables``.

    A failed build leaves the existing tables unchanged. Assertion results are logged and do not filter any rows; with
    ``strict``, a failed assertion raises after the tables are replaced. The result is read back from the new tables
    and contains the revenue and assertion findings for each account and each unknown account id in the logs.
    """
    tables = resolve_tables(spark, source)
    tables.refresh()
    tables.require("accounts", "csm_rep", "contracts", "daily_usage_logs")
    scorecard_df = scorecard(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [anchor],
        policy,
    )
    violations = {
        ORPHANED: orphaned_logs(tables),
        ROGUE: rogue_logs(tables),
        SHELFWARE: shelfware_accounts(tables, anchor, min_commit),
    }
    outputs = {
        name: df.select(lit(CHECKS[name]).alias("test_name"), "*")
        for name, df in violations.items()
    }
    outputs[SCORECARD] = scorecard_df.select(*IDENTITY, *AMOUNTS)

    if namespace is None:
        namespace = f"retention_{uuid.uuid4().hex}"
        create_namespace(
            spark, namespace, resolve_output_folder(spark, None, "warehouse")
        )
    else:
        create_namespace(spark, namespace)
    specs = [
        TableSpec(f"{namespace}.{name}", df, _BUCKET_COLUMNS.get(name), buckets)
        for name, df in outputs.items()
    ]
    replace_tables(specs, output)
    built = {
        name: spark.table(quote_identifier(f"{namespace}.{name}")) for name in outputs
    }
    return with_verdicts(
        _findings(built),
        {check: built[name].count() for name, check in CHECKS.items()},
        strict,
    )


def _findings(built_tables: dict[str, DataFrame]) -> DataFrame:
    def count_logs_by_account(
        table: str, id_column: str, count_column: str
    ) -> DataFrame:
        return (
            built_tables[table]
            .groupBy(col(id_column).alias("account_id"))
            .agg(count("*").alias(count_column))
        )

    accounts = (
        built_tables[SCORECARD]
        .withColumn("known", lit(True))
        .join(
            count_logs_by_account(ROGUE, "account_id", "rogue_logs"),
            "account_id",
            "left",
        )
        .join(
            built_tables[SHELFWARE].select("account_id", lit(True).alias("shelfware")),
            "account_id",
            "left",
        )
    )
    return union_by_name(
        accounts, count_logs_by_account(ORPHANED, "unknown_account_id", "orphaned_logs")
    ).select(
        "account_id",
        fill_null("known", False).alias("known"),
        "region",
        "total_contracted_arr",
        "activated_arr",
        *(fill_null(name, 0).alias(name) for name in ("orphaned_logs", "rogue_logs")),
        fill_null("shelfware", False).alias("shelfware"),
    )
