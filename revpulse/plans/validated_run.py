"""End-to-end pipeline that validates the raw tables, quarantines invalid rows and publishes the scorecard."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    split,
    struct,
    when,
)

from revpulse.functions.amounts import credit_total
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_window
from revpulse.operators import checks
from revpulse.operators.frames import union_by_name, sum_by_account, pad_empty_groups
from revpulse.operators.reps import with_rep
from revpulse.operators.scorecard import AMOUNTS, IDENTITY, scorecard_from_totals
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.releases import find_release, publish
from revpulse.sources.schemas import LOG_COLUMNS
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables

CHECKS = (
    "repeated_log",
    "orphaned_usage",
    "negative_usage",
    "contract_dates",
    "negative_commit",
)

_COUNTS = ["repeats_dropped", "logs_quarantined", "contracts_quarantined"]


def validated_scorecard_run(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate the inputs, deduplicate logs, quarantine invalid rows and publish a scorecard from the valid ones.

    The scorecard, both quarantine tables and the violation counts are published atomically, so readers never see a
    mix of two runs. Log validation is the expensive step, so its output is staged under ``run_id`` and reused when
    an interrupted run is retried with the same id. If a release has been published in the meantime, the retry
    recomputes it from the current logs.
    """
    tables = resolve_tables(spark, source)
    tables.verify("accounts", "csm_rep", "contracts", "daily_usage_logs")
    folder = resolve_output_folder(spark, output, "validated-scorecard")
    latest_release = find_release(spark, folder)
    staging_prefix = f"after-{latest_release.number if latest_release else 0}/{anchor}-{policy.window_days}d"
    staging_table = StoredTable(
        spark, f"{folder}/_screened/{staging_prefix}/{run_id or uuid.uuid4().hex}"
    )
    if not staging_table.exists():
        staging_table.replace(screen_logs(tables, anchor, policy.window_days))
    logs = staging_table.read()
    contracts = validate_contracts(tables.contracts)
    outputs = {
        "scorecard": _score(tables, logs, contracts, anchor, policy),
        "quarantined_logs": logs.filter(_is_quarantined()).select("log.*", "reasons"),
        "quarantined_contracts": contracts.filter(_is_quarantined()),
        "offenders": _count_offenders(logs, contracts),
    }
    return publish(spark, folder, outputs)["scorecard"]


def screen_logs(tables: Tables, anchor: date, window_days: int) -> DataFrame:
    """Deduplicate, validate and pre-aggregate the usage logs.

    Each quarantined log keeps its own row, with the ``log`` struct and its failure ``reasons``. Valid logs
    are aggregated to one row per account with its trailing ``credits``.
    """
    is_orphaned = col("side") == checks.QUARANTINED_SIDE
    return (
        checks.with_side(tables.usage, tables.accounts)
        .groupBy(*LOG_COLUMNS, "side")
        .agg((count("*") - 1).alias("repeats"))
        .withColumn(
            "reasons",
            _failure_reasons(
                orphaned_usage=is_orphaned, negative_usage=checks.negative_usage()
            ),
        )
        .groupBy(
            "account_id",
            "reasons",
            when(_is_quarantined(), struct(*LOG_COLUMNS)).alias("log"),
        )
        .agg(
            F.sum("repeats").alias("repeats_dropped"),
            credit_total(
                where=~_is_quarantined() & in_window(anchor, window_days)
            ).alias("credits"),
        )
    )


def validate_contracts(contracts: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the checks that each contract fails, if any."""
    reasons = _failure_reasons(
        contract_dates=checks.has_invalid_end_date(),
        negative_commit=checks.negative_commit(),
    )
    return contracts.withColumn("reasons", reasons)


def _failure_reasons(**conditions: Column) -> Column:
    """Return the comma-separated names of a row's failed checks, or an empty string for a valid row."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def _is_quarantined() -> Column:
    return col("reasons") != ""


def _score(
    tables: Tables,
    logs: DataFrame,
    contracts: DataFrame,
    anchor: date,
    policy: ActivationPolicy,
) -> DataFrame:
    quarantine_flag = _is_quarantined().cast("int")
    totals = sum_by_account(
        logs.select(
            "account_id",
            "credits",
            "repeats_dropped",
            quarantine_flag.alias("logs_quarantined"),
        ),
        contracts.select("account_id", quarantine_flag.alias("contracts_quarantined")),
    ).withColumn("anchor_date", lit(anchor))
    accounts = with_rep(tables.accounts, tables.reps)
    scorecard_df = scorecard_from_totals(
        accounts, contracts.filter(~_is_quarantined()), totals, [anchor], policy
    )
    return scorecard_df.select(*IDENTITY, *AMOUNTS, *_COUNTS).fillna(0, _COUNTS)


def _count_offenders(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    duplicates = logs.select(
        lit("repeated_log").alias("check_name"), col("repeats_dropped").alias("rows")
    )
    quarantined = union_by_name(
        logs.select("reasons"), contracts.select("reasons")
    ).filter(_is_quarantined())
    violations = quarantined.select(
        explode(split("reasons", ",")).alias("check_name"), lit(1).alias("rows")
    )
    by_check = pad_empty_groups(
        union_by_name(duplicates, violations), check_name=CHECKS
    ).groupBy("check_name")
    return by_check.agg(fill_null(F.sum("rows"), 0).alias("offenders"))
