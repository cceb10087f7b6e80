"""Data quality checks that return the rows violating each rule. Clean data returns no rows.

When the accounts table is too large to broadcast, a first pass over a few columns profiles the logs per account. In
mostly clean data the suspect accounts it finds are few enough to broadcast, which avoids shuffling the logs. If a
shuffle is needed, the profile also identifies the skewed accounts to salt. No check takes more than two passes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnull,
    lit,
    when,
)

from revpulse.functions.amounts import sum_dollars
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import is_active_on
from revpulse.operators.joins import join_on, lookup_join, filter_known_accounts
from revpulse.operators.periods import coverage_gaps
from revpulse.sources.scratch import materialize
from revpulse.sources.sizes import is_small
from revpulse.vocabulary import COMMIT, CREDITS

# An unused active contract above this commit is large enough to flag as shelfware.
SHELFWARE_COMMIT = 50_000.0

# Usage this many days after an account's last contract ends cannot be explained by late deprovisioning.
POST_CONTRACT_DAYS = 90

# Values of the ``side`` column, which separates clean from quarantined usage.
CLEAN_SIDE = "clean"
QUARANTINED_SIDE = "quarantined"


def has_invalid_end_date() -> Column:
    """Check whether a contract ends on or before its start date."""
    return col("start_date") >= col("end_date")


def negative_commit() -> Column:
    """Check whether a contract's commit is negative."""
    return col(COMMIT) < 0


def negative_usage() -> Column:
    """Check whether a log's credits are negative."""
    return col(CREDITS) < 0


def is_large_active_contract(anchor: date, min_commit: float) -> Column:
    """Check whether a contract is active on the anchor date and its commit exceeds ``min_commit``."""
    return is_active_on(anchor) & (col(COMMIT) > min_commit)


def profile_measures() -> list[Column]:
    """Return the aggregates ``logs``, ``negative_logs``, ``last_day`` and ``first_day`` (null if any date is null)."""
    return [
        count("*").alias("logs"),
        count_if(negative_usage()).alias("negative_logs"),
        when(count("date") == count("*"), F.min("date")).alias("first_day"),
        F.max("date").alias("last_day"),
    ]


def usage_profile(usage: DataFrame) -> DataFrame:
    """Compute :func:`profile_measures` per account id. Null ids form a single group."""
    return usage.groupBy("account_id").agg(*profile_measures())


def with_side(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``side``: clean if the log's account exists, otherwise quarantined."""
    if is_small(accounts):
        known_ids = accounts.select("account_id", lit(CLEAN_SIDE).alias("side"))
        return lookup_join(usage, known_ids, ["account_id"], "left").withColumn(
            "side", fill_null("side", QUARANTINED_SIDE)
        )
    key_sizes = materialize(usage.groupBy("account_id").count())
    unknown_ids = key_sizes.select(
        "account_id", lit(QUARANTINED_SIDE).alias("side")
    ).join(accounts, "account_id", "anti")
    tagged_usage = lookup_join(
        usage, unknown_ids, ["account_id"], "left", key_sizes=key_sizes
    )
    side = when(isnull("account_id"), QUARANTINED_SIDE).otherwise(
        fill_null("side", CLEAN_SIDE)
    )
    return tagged_usage.withColumn("side", side)


def orphaned_usage(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return logs whose account id is null or has no match in ``accounts``."""
    return (
        with_side(usage, accounts).filter(col("side") == QUARANTINED_SIDE).drop("side")
    )


def rogue_usage(
    usage: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return logs of known accounts on dates with no active contract, adding ``latest_contract_end_date``."""
    return _logs_within_gaps(usage, coverage_gaps(accounts, contracts), profile)


def post_contract_usage(
    usage: DataFrame,
    accounts: DataFrame,
    contracts: DataFrame,
    min_days: int = POST_CONTRACT_DAYS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return logs of known accounts dated at least ``min_days`` after the account's last contract ended."""
    latest_end_date = F.max("end_date")
    post_contract_gaps = (
        contracts.filter(col("end_date").isNotNull())
        .groupBy("account_id")
        .agg(
            latest_end_date.alias("latest_contract_end_date"),
            date_add(latest_end_date, min_days).alias("gap_from"),
            lit(None).cast("date").alias("gap_to"),
        )
    )
    post_contract_logs = _logs_within_gaps(
        usage, filter_known_accounts(post_contract_gaps, accounts), profile
    )
    return post_contract_logs.withColumn(
        "days_after_end", datediff("date", "latest_contract_end_date")
    )


def never_used_accounts(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Return accounts with no usage logs. Any log counts as usage, regardless of its date or credits."""
    return accounts.join(
        usage.select("account_id").distinct(), "account_id", "left_anti"
    )


def unused_large_accounts(
    accounts: DataFrame,
    contracts: DataFrame,
    usage: DataFrame,
    anchor: date,
    min_commit: float = SHELFWARE_COMMIT,
) -> DataFrame:
    """Return never-used accounts with large active contracts, adding those contracts' count and total commit."""
    large_contract_totals = (
        contracts.filter(is_large_active_contract(anchor, min_commit))
        .groupBy("account_id")
        .agg(
            count("*").alias("active_contracts"),
            sum_dollars().alias("total_active_commit_dollars"),
        )
    )
    return never_used_accounts(
        large_contract_totals.join(accounts, "account_id"), usage
    )


def _logs_within_gaps(
    usage: DataFrame, gaps: DataFrame, profile: DataFrame | None
) -> DataFrame:
    """Return logs within one of their account's disjoint gaps. Null dates match the gap with no start date."""

    def overlaps_gap(start: Column, end: Column) -> Column:
        return (col("gap_from").isNull() | (end >= col("gap_from"))) & fill_null(
            start <= col("gap_to"), True
        )

    key_sizes = None
    if not is_small(gaps):
        profile = (
            materialize(usage_profile(usage).drop("negative_logs"))
            if profile is None
            else profile
        )
        key_sizes = profile.select("account_id", "logs")
        gaps = join_on(
            gaps,
            profile,
            ["account_id"],
            "left_semi",
            overlaps_gap(col("first_day"), col("last_day")),
        )
    in_gap = overlaps_gap(col("date"), col("date"))
    return lookup_join(
        usage, gaps, ["account_id"], where=in_gap, key_sizes=key_sizes
    ).drop("gap_from", "gap_to")
