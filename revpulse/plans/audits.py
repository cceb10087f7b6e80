"""Data quality audits of a source dataset: completeness, referential integrity and anomalies."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType

from revpulse.functions.amounts import (
    array_sum,
    credit_total,
    sum_dollars,
    percent,
    ratio,
    round_amount,
)
from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import is_active_on
from revpulse.functions.rules import (
    has_sustained_overage,
    burned_in_january,
    normalize_account_id,
    normalized_rep_id,
)
from revpulse.operators import checks
from revpulse.operators.contracts import primary_credits
from revpulse.operators.frames import union_by_name, sum_by_account
from revpulse.operators.joins import lookup_join
from revpulse.operators.periods import expanded_accounts
from revpulse.operators.usage import credits_by_month
from revpulse.policy import ANCHOR, YEAR
from revpulse.sources.schemas import CSV_SCHEMAS
from revpulse.sources.scratch import materialize, materialize_if_large
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import COMMIT

log = logging.getLogger(__name__)


def dataset_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count and log never-used accounts, orphan usage ids, and ids with multiple contracts."""
    tables = resolve_tables(spark, source)
    tables.require("accounts", "contracts", "daily_usage_logs")
    contracts = tables.contracts.filter(col("account_id").isNotNull())
    sources = {"known": tables.accounts, "logs": tables.usage, "contracts": contracts}
    counts_by_id = sum_by_account(
        *(df.select("account_id", lit(1).alias(name)) for name, df in sources.items())
    )
    is_known = col("known") > 0
    has_usage = col("logs") > 0
    accounts = count_if(is_known)
    never_used = count_if(is_known & ~has_usage)
    multi_contract = count_if(col("contracts") > 1)
    audit = materialize(
        counts_by_id.agg(
            accounts.alias("accounts"),
            never_used.alias("never_used_accounts"),
            fill_null(percent(never_used, accounts), 0.0).alias("never_used_pct"),
            count_if(has_usage & ~is_known).alias("unmapped_ids"),
            multi_contract.alias("multi_contract_accounts"),
            (never_used > 0).alias("shelfware_found"),
            (multi_contract > 0).alias("expansions_found"),
        )
    )
    stats = audit.first()
    log.info(
        "%d accounts (%.1f%%) have never logged usage",
        stats.never_used_accounts,
        stats.never_used_pct,
    )
    log.info("%d ids in the usage logs belong to no account", stats.unmapped_ids)
    log.info("%d accounts hold more than one contract", stats.multi_contract_accounts)
    return audit


def table_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each source table's row count and date range as a basic completeness and freshness check."""
    tables = resolve_tables(spark, source)
    tables.require(*CSV_SCHEMAS)

    def summarize_table(name: str) -> DataFrame:
        date_columns = [
            field.name for field in CSV_SCHEMAS[name] if field.dataType == DateType()
        ]
        null_date = lit(None).cast("date")
        return tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            array_min(array(null_date, *map(F.min, date_columns))).alias("first_date"),
            array_max(array(null_date, *map(F.max, date_columns))).alias("last_date"),
        )

    return union_by_name(*map(summarize_table, CSV_SCHEMAS))


def audit_multi_contract_accounts(
    spark: SparkSession, source: Source, *, anchor: date = ANCHOR
) -> DataFrame:
    """List account ids with multiple contracts and the active revenue excluded from the snapshot.

    The snapshot uses only the largest active contract; ``unshown_commit`` is the total of the other active ones.
    """
    is_active = is_active_on(anchor)
    grouped = (
        resolve_tables(spark, source)
        .contracts.filter(col("account_id").isNotNull())
        .groupBy("account_id")
    )
    return grouped.agg(
        count("*").alias("contracts"),
        count_if(is_active).alias("live_contracts"),
        sum_dollars(where=is_active).alias("live_commit"),
        round_amount(
            sum_dollars(where=is_active) - F.max(when(is_active, col(COMMIT)))
        ).alias("unshown_commit"),
    ).filter(col("contracts") > 1)


def audit_orphan_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List usage ids that match no account, with their volume and the most likely intended account.

    The suggested match ignores surrounding spaces and ASCII case, the usual errors in metering configuration.
    """
    tables = resolve_tables(spark, source)
    normalized_id = normalize_account_id("account_id").alias("spelling")
    account_lookup = tables.accounts.groupBy(normalized_id).agg(
        F.min("account_id").alias("likely_account_id")
    )
    usage_by_id = tables.usage.groupBy("account_id").agg(
        count("*").alias("logs"),
        credit_total().alias("credits"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    orphans = usage_by_id.join(tables.accounts, "account_id", "left_anti")
    return (
        orphans.select("*", normalized_id)
        .join(account_lookup, "spelling", "left")
        .drop("spelling")
    )


def audit_never_used(
    spark: SparkSession, source: Source, *, anchor: date = ANCHOR
) -> DataFrame:
    """List every account that has never logged usage, with its contract commits."""
    tables = resolve_tables(spark, source)
    contract_stats = tables.contracts.groupBy("account_id").agg(
        count("*").alias("contracts"),
        ratio(sum_dollars(), count(COMMIT)).alias("avg_commit"),
        sum_dollars(where=is_active_on(anchor)).alias("live_commit"),
        F.min("start_date").alias("first_start_date"),
    )
    unused = checks.never_used_accounts(
        tables.accounts.select("account_id", "company_name", "rep_id"), tables.usage
    )
    return unused.join(contract_stats, "account_id", "left").fillna(
        0, ["contracts", "live_commit"]
    )


def normalize_rep_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Match accounts to reps across inconsistent id formats, such as ``CSM_001`` and ``CSM-001``.

    An exact match takes precedence. The fallback is the smallest rep id with the same normalized form.
    """
    tables = resolve_tables(spark, source)
    rep = struct("csm_id", "name", "region", "segment")
    reps = tables.reps.select(col("csm_id").alias("rep_id"), rep.alias("exact"))
    normalized_id = normalized_rep_id("rep_id").alias("normalized_rep_id")
    rep_lookup = reps.groupBy(normalized_id).agg(F.min("exact").alias("normalized"))
    accounts = tables.accounts.select("account_id", "rep_id", normalized_id)
    matched = lookup_join(
        lookup_join(accounts, reps, ["rep_id"], "left"),
        rep_lookup,
        ["normalized_rep_id"],
        "left",
    )
    match_kind = case_when(
        [(col(name).isNotNull(), name) for name in ("exact", "normalized")], "none"
    )
    resolved = matched.withColumn("rep", coalesce("exact", "normalized"))
    return resolved.select(*accounts.columns, match_kind.alias("match_kind"), "rep.*")


def edge_case_verification(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Return a single-row summary of each known anomaly type in a dataset.

    Covers first-month usage spikes, never-used accounts, sustained overage, expansions, orphan logs and logs
    long after the last contract, using the same rules as the detectors.
    """
    tables = resolve_tables(spark, source)
    by_month = col("by_month")
    allowance = col("monthly_credits")
    has_spike = burned_in_january(by_month, allowance)
    has_overage = has_sustained_overage(by_month, allowance)
    is_unused = isnull("logs")
    is_orphan = isnull("known")
    profile = materialize_if_large(
        credits_by_month(tables.usage, year, *checks.profile_measures())
    )
    post_contract_logs = checks.post_contract_usage(
        tables.usage, tables.accounts, tables.contracts, profile=profile
    )

    def scalar_count(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    return _yearly_summary_by_id(tables, profile, year).agg(
        count_if(has_spike).alias("spike_accounts"),
        ratio(
            credit_total(by_month[0], has_spike),
            credit_total(array_sum(by_month), has_spike),
        ).alias("month1_share"),
        count_if(is_unused).alias("shelfware_accounts"),
        ratio(
            sum_dollars("signed", is_unused), F.sum(when(is_unused, col("priced")))
        ).alias("avg_shelfware_commit"),
        count_if(has_overage).alias("overage_accounts"),
        F.min(when(has_overage, ratio(array_min(by_month), allowance))).alias(
            "min_overage_ratio"
        ),
        F.max(when(has_overage, ratio(array_max(by_month), allowance))).alias(
            "max_overage_ratio"
        ),
        scalar_count(expanded_accounts(tables.contracts)).alias("expansion_accounts"),
        fill_null(F.sum(when(is_orphan, col("logs"))), 0).alias("orphan_logs"),
        scalar_count(post_contract_logs).alias("post_contract_logs"),
    )


def _yearly_summary_by_id(tables: Tables, profile: DataFrame, year: int) -> DataFrame:
    """Return the monthly usage, allowance and total commit for every account and orphan usage id."""
    commits = tables.contracts.groupBy("account_id").agg(
        sum_dollars().alias("signed"), count(COMMIT).alias("priced")
    )
    return (
        tables.accounts.select("account_id", lit(True).alias("known"))
        .join(primary_credits(tables.contracts, year), "account_id", "left")
        .join(commits, "account_id", "left")
        .join(profile, "account_id", "full")
    )
