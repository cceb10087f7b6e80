"""Data quality checks. A check passes when it finds no violations.

Every job here logs its check results. With ``strict`` it also raises ``DataQualityError`` if any check
failed, after all of them have run, so that a scheduler can block downstream jobs.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from revpulse.errors import DataQualityError
from revpulse.functions.amounts import credit_total
from revpulse.functions.basics import ColumnOrName, fill_null
from revpulse.operators import checks
from revpulse.operators.frames import union_by_name, sum_by_account
from revpulse.operators.ranking import sorted_rows
from revpulse.operators.usage import drop_null_keys
from revpulse.plans.quarantine import split_usage
from revpulse.policy import ANCHOR
from revpulse.sources.scratch import (
    materialize,
    resolve_output_folder,
    materialize_if_large,
)
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import COLORS, COMMIT, CREDITS, REGIONS, SEGMENTS

log = logging.getLogger(__name__)

# Maximum number of offending account ids listed in a failure message.
NAMED_IDS = 10

# Description of each check's violations, used in its failure message.
OFFENDERS = {
    "orphaned_usage": "usage logs belong to no account",
    "orphaned_account_ids": "ids in the usage logs belong to no account",
    "rogue_out_of_contract_usage": "usage logs fall on a day that no contract covers",
    "shelfware_zero_usage": "accounts hold a large live contract but have never logged usage",
    "contract_dates": "contracts end on or before the day they start",
    "negative_commit": "contracts have a negative commit",
    "negative_usage": "usage logs have negative credits",
}


def dq_orphaned_usage(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that every usage log references a known account; return violations sorted by id and date."""
    violations = orphaned_logs(resolve_tables(spark, source))
    order_by = ["unknown_account_id", "date", "log_id"]
    return _assert_empty(
        "orphaned_usage", violations, order_by, strict, blamed="unknown_account_id"
    )


def dq_rogue_usage(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that known accounts have no out-of-contract usage; return violations sorted by id and date.

    Logs of unknown accounts are handled by :func:`dq_orphaned_usage`, so the two checks fail independently.
    """
    violations = rogue_logs(resolve_tables(spark, source))
    return _assert_empty(
        "rogue_out_of_contract_usage",
        violations,
        ["account_id", "usage_date", "log_id"],
        strict,
    )


def dq_shelfware(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    min_commit: float = checks.SHELFWARE_COMMIT,
    strict: bool = False,
) -> DataFrame:
    """Check that every account with a large active contract has usage; return violations, largest commit first."""
    unused = shelfware_accounts(resolve_tables(spark, source), anchor, min_commit)
    return _assert_empty(
        "shelfware_zero_usage",
        unused,
        [desc("total_active_commit_dollars"), "account_id"],
        strict,
    )


def orphaned_logs(tables: Tables) -> DataFrame:
    """Return the usage logs that fail :func:`dq_orphaned_usage`."""
    df = checks.orphaned_usage(tables.usage, tables.accounts)
    return df.select(
        "log_id", col("account_id").alias("unknown_account_id"), "date", CREDITS
    )


def rogue_logs(tables: Tables) -> DataFrame:
    """Return the usage logs that fail :func:`dq_rogue_usage`."""
    df = checks.rogue_usage(tables.usage, tables.accounts, tables.contracts)
    return df.select(
        "log_id",
        "account_id",
        col("date").alias("usage_date"),
        CREDITS,
        "latest_contract_end_date",
    )


def shelfware_accounts(tables: Tables, anchor: date, min_commit: float) -> DataFrame:
    """Return the accounts that fail :func:`dq_shelfware`."""
    df = checks.unused_large_accounts(
        tables.accounts, tables.contracts, tables.usage, anchor, min_commit
    )
    return df.select(
        "account_id", "company_name", "active_contracts", "total_active_commit_dollars"
    )


def dq_invalid_values(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """List contracts with an invalid end date or a negative commit, and logs with negative credits."""
    tables = resolve_tables(spark, source)
    contract_checks = {
        "contract_dates": checks.has_invalid_end_date(),
        "negative_commit": checks.negative_commit(),
    }
    detail_cols = ("contract_id", "account_id", "start_date", "end_date", COMMIT)
    dfs = [
        tables.contracts.filter(cond).select(lit(name), *detail_cols)
        for name, cond in contract_checks.items()
    ]
    invalid_logs = tables.usage.filter(checks.negative_usage())
    dfs.append(
        invalid_logs.select(
            lit("negative_usage"), "log_id", "account_id", "date", "date", CREDITS
        )
    )
    columns = (
        "check_name",
        "record_id",
        "account_id",
        "first_date",
        "last_date",
        "amount",
    )
    violations = materialize(union_by_name(*(df.toDF(*columns) for df in dfs)))
    check_names = [*contract_checks, "negative_usage"]
    counts = violations.agg(
        *(count_if(col("check_name") == name).alias(name) for name in check_names)
    )
    return with_verdicts(violations, counts.first().asDict(), strict)


def dq_report(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    min_commit: float = checks.SHELFWARE_COMMIT,
    strict: bool = False,
) -> DataFrame:
    """Run all seven checks as one query and return the violation count and pass/fail status of each."""
    tables = resolve_tables(spark, source)
    profile = materialize_if_large(checks.usage_profile(tables.usage))
    account_counts = sum_by_account(
        _flag_rows(tables.accounts, known=True),
        profile.select(
            "account_id", "logs", col("negative_logs").alias("negative_usage")
        ),
        _flag_rows(
            checks.rogue_usage(
                tables.usage, tables.accounts, tables.contracts, profile
            ),
            uncovered=True,
        ),
        _flag_rows(
            tables.contracts,
            large=checks.is_large_active_contract(anchor, min_commit),
            contract_dates=checks.has_invalid_end_date(),
            negative_commit=checks.negative_commit(),
        ),
    )
    is_known = col("known") > 0
    has_usage = col("logs") > 0
    count_exprs = {
        "orphaned_usage": F.sum(when(~is_known, col("logs"))),
        "orphaned_account_ids": count_if(has_usage & ~is_known),
        "rogue_out_of_contract_usage": F.sum("uncovered"),
        "shelfware_zero_usage": count_if(is_known & ~has_usage & (col("large") > 0)),
        **{
            name: F.sum(name)
            for name in ("contract_dates", "negative_commit", "negative_usage")
        },
    }
    counts = materialize(
        account_counts.agg(
            *(fill_null(expr, 0).alias(name) for name, expr in count_exprs.items())
        )
    )
    report = counts.unpivot([], list(count_exprs), "check_name", "offenders")
    return with_verdicts(
        report.withColumn("passed", col("offenders") == 0),
        counts.first().asDict(),
        strict,
    )


def dq_keys_and_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per orphaned foreign key, out-of-domain value and duplicate key in the five source tables."""
    tables = resolve_tables(spark, source)
    is_duplicate = col("count") > 1

    def count_by_value(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(col(name).alias("value")).count()

    def find_orphaned_keys(
        df: DataFrame, name: str, valid_keys: DataFrame
    ) -> DataFrame:
        return count_by_value(df, name).join(
            valid_keys.toDF("value"), "value", "left_anti"
        )

    def find_invalid_values(
        df: DataFrame, name: str, allowed_values: tuple[str, ...]
    ) -> DataFrame:
        return count_by_value(
            df.filter(col(name).isNull() | ~col(name).isin(*allowed_values)), name
        )

    account_ids = tables.accounts.select("account_id")
    duplicate_ratings = (
        drop_null_keys(tables.ratings)
        .groupBy("account_id", "date")
        .count()
        .filter(is_duplicate)
    )
    violations = {
        "unmatched_rep": find_orphaned_keys(
            tables.accounts, "rep_id", tables.reps.select("csm_id")
        ),
        "contract_account": find_orphaned_keys(
            tables.contracts, "account_id", account_ids
        ),
        "health_account": find_orphaned_keys(tables.ratings, "account_id", account_ids),
        "region": find_invalid_values(tables.reps, "region", REGIONS),
        "segment": find_invalid_values(tables.reps, "segment", SEGMENTS),
        "health_color": find_invalid_values(tables.ratings, "health_color", COLORS),
        "repeated_log": count_by_value(tables.usage, "log_id").filter(is_duplicate),
        "repeated_rating": duplicate_ratings.groupBy("account_id").sum("count"),
    }
    columns = ("check_name", "value", "row_count")
    return union_by_name(
        *(df.select(lit(name), "*").toDF(*columns) for name, df in violations.items())
    )


def quarantine_split(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Split usage logs into clean and quarantined tables, so logs of unknown accounts do not inflate metrics.

    A single write produces both tables as the partitions ``side=clean`` and ``side=quarantined``, replacing
    the previous pair together. Returns daily totals for each partition.
    """
    return (
        split_usage(
            resolve_tables(spark, source),
            resolve_output_folder(spark, output, "usage-quarantine"),
        )
        .groupBy("side", "date")
        .agg(
            F.count("*").alias("logs"),
            count_distinct("account_id").alias("account_ids"),
            credit_total().alias("credits"),
        )
    )


def report_orphans_and_values(tables: Tables) -> None:
    """Log the results of :func:`dq_orphaned_usage` and :func:`dq_invalid_values` without listing failing rows.

    Only per-account counts are needed, so the usage logs are scanned once, reading just two columns.
    """
    contract_checks = {
        "contract_dates": checks.has_invalid_end_date(),
        "negative_commit": checks.negative_commit(),
    }
    account_counts = materialize(
        sum_by_account(
            _flag_rows(tables.accounts, known=isnotnull("account_id")),
            _flag_rows(tables.contracts, **contract_checks),
            _flag_rows(
                tables.usage, count=True, negative_usage=checks.negative_usage()
            ),
        )
    )
    orphans = account_counts.filter((col("known") == 0) & (col("count") > 0))
    log_count, detail = _summarize_offenders(
        orphans.select(col("account_id").alias("unknown_account_id"), "count")
    )
    with_verdicts(
        account_counts, {"orphaned_usage": log_count}, strict=False, detail=detail
    )
    invalid_counts = account_counts.agg(
        *(F.sum(name).alias(name) for name in (*contract_checks, "negative_usage"))
    )
    with_verdicts(account_counts, invalid_counts.first().asDict(), strict=False)


def with_verdicts(
    result: DataFrame, offenders: Mapping[str, int], strict: bool, detail: str = ""
) -> DataFrame:
    """Log whether each check passed and return ``result``.

    If ``strict`` is set and any check failed, raise ``DataQualityError`` with ``result`` attached.
    """
    failures = []
    for name, count in offenders.items():
        if count:
            failures.append(f"{name} failed: {count} {OFFENDERS[name]}{detail}")
            log.warning(failures[-1])
        else:
            log.info("%s passed", name)
    if failures and strict:
        raise DataQualityError("; ".join(failures), result)
    return result


def _assert_empty(
    name: str,
    offenders: DataFrame,
    order_by: Sequence[ColumnOrName],
    strict: bool,
    blamed: str | None = None,
) -> DataFrame:
    """Report the check result and return the sorted violations.

    If ``blamed`` is given, the failure message lists the most frequent ids in that column.
    """
    violations = materialize(offenders)
    count, detail = (
        _summarize_offenders(violations.groupBy(blamed).count())
        if blamed
        else (violations.count(), "")
    )
    result = sorted_rows(violations, *order_by).select(
        lit(name).alias("test_name"), "*"
    )
    return with_verdicts(result, {name: count}, strict, detail)


def _flag_rows(df: DataFrame, **conditions: Column | bool) -> DataFrame:
    return df.select(
        "account_id",
        *(lit(cond).cast("int").alias(name) for name, cond in conditions.items()),
    )


def _summarize_offenders(ids: DataFrame) -> tuple[int, str]:
    """Given a violation ``count`` per id, return the total and a message listing the most frequent ids."""
    id_col = ids.columns[0]
    totals = ids.agg(struct(F.count("*"), F.sum("count"))).scalar()
    top_rows = (
        ids.orderBy(desc("count"), id_col)
        .limit(NAMED_IDS)
        .select(id_col, totals)
        .collect()
    )
    id_count, violation_count = top_rows[0][1] if top_rows else (0, 0)
    id_labels = [repr(key) for key, _ in top_rows] + ["..."] * (
        id_count > len(top_rows)
    )
    return (
        violation_count,
        f" ({id_count} {id_col.replace('_', ' ')}s: {', '.join(id_labels)})",
    )
