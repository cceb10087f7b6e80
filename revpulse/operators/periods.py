"""Contract interval operations: merged islands, prorated windows, coverage gaps and effective entitlements.

Contracts are first aggregated to their distinct dates, so the size of an account's window partition is
bounded by the number of calendar days rather than the number of contracts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from revpulse.functions.amounts import exact, ratio, round_amount
from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import is_valid_contract, overlaps_period, window_start
from revpulse.operators.frames import explode_values, union_by_name
from revpulse.operators.joins import lookup_join
from revpulse.operators.ranking import with_row_number
from revpulse.operators.timeline import by_account, preceding_rows, cumulative_rows
from revpulse.sources.scratch import materialize
from revpulse.vocabulary import COMMIT, MONTHLY_CREDITS

# Key columns of a term: contracts with the same account and dates share one.
_TERM = ("account_id", "start_date", "end_date")


def merged_periods(contracts: DataFrame) -> DataFrame:
    """Merge overlapping contracts into periods, summing their ``commit`` and ``monthly_credits``.

    A contract that starts on another's last day merges with it; one that starts the next day does not.
    Inverted contracts (end before start) overlap nothing, not even each other. Those with identical dates are
    collapsed into one row: ``contracts`` is the number of periods it represents and ``island_id`` the last one's id.
    """
    # Contracts with the same start date always merge, unless they end before they start.
    inverted_end = when(_ends_before_start(), col("end_date"))
    starts = (
        _drop_incomplete_terms(contracts)
        .groupBy("account_id", "start_date", inverted_end)
        .agg(
            F.max("end_date").alias("end_date"),
            count("*").alias("contracts"),
            F.sum(exact(COMMIT)).alias("commit"),
            F.sum(fill_null(MONTHLY_CREDITS, 0)).alias("monthly_credits"),
        )
    )
    return (
        _with_islands(starts)
        .groupBy("account_id", "island_id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *(
                F.sum(name).alias(name)
                for name in ("commit", "monthly_credits", "contracts")
            ),
        )
    )


def contract_islands(contracts: DataFrame) -> DataFrame:
    """Return :func:`merged_periods` with exactly one row per island, numbered from 1 within each account."""
    periods = materialize(merged_periods(contracts))
    is_inverted = _ends_before_start()
    is_grouped = is_inverted & (col("contracts") > 1)
    offsets = periods.filter(is_grouped).select(
        *_TERM, (col("island_id") - col("contracts")).alias("islands_before")
    )
    if not offsets.count():
        return periods
    numbered = with_row_number(
        _drop_incomplete_terms(contracts).filter(is_inverted), ["contract_id"], by=_TERM
    )
    inverted_islands = lookup_join(numbered, offsets, _TERM).select(
        *_TERM,
        (col("islands_before") + col("position")).alias("island_id"),
        exact(COMMIT).alias("commit"),
        fill_null(MONTHLY_CREDITS, 0).alias("monthly_credits"),
        lit(1).alias("contracts"),
    )
    return periods.filter(~is_grouped).unionByName(inverted_islands)


def periods_in_windows(
    periods: DataFrame, anchors: Sequence[date], window_days: int
) -> DataFrame:
    """Return each period once per ``anchor_date`` whose trailing window it overlaps.

    ``active_days`` is the number of overlapping days, and ``credit_days`` is that number times the monthly credits.
    """
    anchor = col("anchor_date")
    first_day = window_start(anchor, window_days)
    active_days = (
        datediff(least("end_date", anchor), greatest("start_date", first_day)) + 1
    )
    overlapping = explode_values(periods, "anchor_date", anchors).filter(
        overlaps_period(first_day, anchor)
    )
    return overlapping.withColumns(
        {
            "active_days": active_days,
            "credit_days": col("monthly_credits") * active_days,
        }
    )


def expansions(contracts: DataFrame) -> DataFrame:
    """Return the contracts that overlap an existing island, each compared with that island's base contract."""
    is_first_in_term = col("contract_id") == col("first.contract_id")
    max_prior_end = when(is_first_in_term, col("reach")).otherwise(
        greatest("reach", "end_date")
    )
    overlap_days = datediff(least("end_date", max_prior_end), "start_date") + 1
    return (
        lookup_join(contracts, _terms_with_base_contract(contracts), _TERM)
        .filter(col("start_date") <= max_prior_end)
        .select(
            "contract_id",
            "account_id",
            "start_date",
            COMMIT,
            col("base.contract_id").alias("base_contract_id"),
            greatest(overlap_days, lit(0)).alias("overlap_days"),
            ratio(COMMIT, f"base.{COMMIT}").alias("commit_ratio"),
        )
    )


def expanded_accounts(contracts: DataFrame) -> DataFrame:
    """Return the ids of accounts with at least one expansion."""
    multi_contract_periods = merged_periods(contracts).filter(
        (col("contracts") > 1) & ~_ends_before_start()
    )
    return multi_contract_periods.select("account_id").distinct()


def coverage_gaps(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each account's maximal intervals without a live contract, from ``gap_from`` to ``gap_to``.

    A null bound is open-ended, so every account has a first gap with no start and a last one with no end.
    ``latest_contract_end_date`` is computed over all of the account's contracts, including invalid ones.
    """
    boundaries = union_by_name(
        contracts.select(
            "account_id",
            when(is_valid_contract(), col("start_date")).alias("covered_from"),
            "end_date",
        ),
        accounts.select("account_id", lit(True).alias("known")),
    )
    starts = boundaries.groupBy("account_id", "covered_from").agg(
        F.max("end_date").alias("end_date"), F.max("known").alias("known")
    )
    # The row with a null start sorts last: it produces the final gap, and its end dates do not count as coverage.
    covered_until = F.max("end_date").over(
        preceding_rows(by_account(asc_nulls_last("covered_from")))
    )
    gaps = starts.select(
        "account_id",
        date_add(covered_until, 1).alias("gap_from"),
        date_sub("covered_from", 1).alias("gap_to"),
        F.max("end_date").over(by_account()).alias("latest_contract_end_date"),
        F.max("known").over(by_account()).alias("known"),
    )
    return gaps.filter(
        col("known") & fill_null(col("gap_from") <= col("gap_to"), True)
    ).drop("known")


def entitlement_intervals(contracts: DataFrame) -> DataFrame:
    """Return the intervals between an account's contract starts and ends, with the totals in effect in each."""
    start_event = struct(col("start_date").alias("valid_from"), lit(1).alias("sign"))
    end_event = struct(
        date_add("end_date", 1).alias("valid_from"), lit(-1).alias("sign")
    )
    sign = col("sign")
    deltas = (
        contracts.filter(is_valid_contract())
        .select("*", inline(array(start_event, end_event)))
        .groupBy("account_id", "valid_from")
        .agg(
            F.sum(sign).alias("contracts"),
            F.sum(exact(sign * col(COMMIT))).alias("commit"),
            F.sum(sign * fill_null(MONTHLY_CREDITS, 0)).alias("credits"),
        )
    )
    window = by_account("valid_from")
    intervals = deltas.select(
        "account_id",
        "valid_from",
        date_sub(lead("valid_from").over(window), 1).alias("valid_to"),
        F.sum("contracts").over(cumulative_rows(window)).alias("live_contracts"),
        round_amount(F.sum("commit").over(cumulative_rows(window))).alias("arr"),
        F.sum("credits").over(cumulative_rows(window)).alias("monthly_credits"),
    )
    return intervals.filter(col("live_contracts") > 0)


def _drop_incomplete_terms(contracts: DataFrame) -> DataFrame:
    return contracts.dropna(subset=list(_TERM))


def _terms_with_base_contract(contracts: DataFrame) -> DataFrame:
    """Return each term's ``first`` contract, ``reach`` (latest prior end) and ``base`` (its island's first contract).

    An account can have a term for every pair of dates, so terms are ordered only within their start date. The
    account-level windows then run over just one row per start date.
    """
    keys = ["account_id", "start_date"]
    terms = (
        _drop_incomplete_terms(contracts)
        .groupBy(*_TERM)
        .agg(F.min(struct("contract_id", COMMIT)).alias("first"))
    )
    terms = terms.withColumn(
        "previous_end",
        lag("end_date").over(Window.partitionBy(*keys).orderBy("end_date")),
    )
    # A contract that ends before it starts cannot be the base of another contract.
    base_candidate = F.min(
        when(~_ends_before_start(), struct("end_date", "contract_id", COMMIT))
    ).alias("opener")
    starts = (
        _drop_incomplete_terms(contracts)
        .groupBy(*keys)
        .agg(F.max("end_date").alias("last_end"), base_candidate)
    )
    starts = starts.withColumn(
        "earlier_end", F.max("last_end").over(preceding_rows(by_account("start_date")))
    )
    new_base = when(
        fill_null(col("start_date") > col("earlier_end"), True), col("opener")
    )
    starts = starts.withColumn(
        "base",
        last(new_base, ignorenulls=True).over(
            cumulative_rows(by_account("start_date"))
        ),
    )
    max_prior_end = greatest("earlier_end", "previous_end").alias("reach")
    return terms.join(starts, keys).select(*_TERM, "first", max_prior_end, "base")


def _with_islands(terms: DataFrame) -> DataFrame:
    """Add each term's ``reach`` (latest prior end), ``opens`` (number of islands it starts) and ``island_id``."""
    overlaps_prior = col("start_date") <= col("reach")
    return (
        terms.withColumn("reach", F.max("end_date").over(preceding_rows(_term_order())))
        .withColumn(
            "opens",
            case_when(
                [(overlaps_prior, 0), (_ends_before_start(), col("contracts"))], 1
            ),
        )
        .withColumn("island_id", F.sum("opens").over(cumulative_rows(_term_order())))
    )


def _term_order() -> WindowSpec:
    return by_account("start_date", "end_date")


def _ends_before_start() -> Column:
    return col("end_date") < col("start_date")
