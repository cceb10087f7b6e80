"""Selection of one representative contract per account."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from revpulse.functions.basics import fill_null
from revpulse.functions.dates import (
    is_active_on,
    is_valid_contract,
    overlaps_period,
    year_bounds,
)
from revpulse.operators.frames import explode_values, aggregate_by_account_and_anchor
from revpulse.operators.ranking import first_per_key, nulls_last, sort_struct
from revpulse.operators.timeline import preceding_rows
from revpulse.vocabulary import COMMIT, MONTHLY_CREDITS

_FIELDS = ("contract_id", "start_date", "end_date", COMMIT, MONTHLY_CREDITS)


def order_by_amount_desc(amount_col: str = COMMIT) -> list[Column]:
    """Return sort keys for descending amount with nulls last, breaking ties by the smallest contract id."""
    return [*nulls_last(-col(amount_col)), col("contract_id")]


def live_contracts(contracts: DataFrame, anchors: Sequence[date]) -> DataFrame:
    """Return the active contract with the highest commit per account id and ``anchor_date``."""
    candidates = contracts.filter(overlaps_period(min(anchors), max(anchors)))
    active = explode_values(candidates, "anchor_date", anchors).filter(
        is_active_on(col("anchor_date"))
    )
    largest = aggregate_by_account_and_anchor(
        active,
        anchors,
        F.min(sort_struct(order_by_amount_desc(), _FIELDS)).alias("contract"),
    )
    return largest.select(
        "account_id", "anchor_date", *(f"contract.{name}" for name in _FIELDS)
    )


def first_contracts(contracts: DataFrame) -> DataFrame:
    """Return the contract with the earliest start date per account id."""
    dated_contracts = contracts.filter(col("start_date").isNotNull())
    return first_per_key(
        dated_contracts,
        ["account_id"],
        [col("start_date"), col("contract_id")],
        _FIELDS,
    )


def primary_credits(contracts: DataFrame, year: int) -> DataFrame:
    """Return each account id's ``monthly_credits`` from its earliest contract that overlaps ``year``."""
    primary = first_contracts(contracts.filter(overlaps_period(*year_bounds(year))))
    return primary.select("account_id", col(MONTHLY_CREDITS).alias("monthly_credits"))


def largest_contract_changes(
    contracts: DataFrame, first_day: date, last_day: date, by: str = COMMIT
) -> DataFrame:
    """Return the dates in a range on which a ``contract`` (a struct) becomes its account's largest active contract.

    The largest active contract on any date is the one from the most recent change, provided it has not ended.

    The range is split into 64-day blocks, so the days a contract covers in a block fit in a 64-bit mask.
    A contract is the largest on the days whose bits no larger contract has set. Identical bitmasks are
    deduplicated first, which limits each window partition to 2,080 rows however many contracts an account has.
    """
    range_start = lit(first_day)
    spans = contracts.filter(
        is_valid_contract() & overlaps_period(first_day, last_day)
    ).select(
        "account_id",
        sort_struct(order_by_amount_desc(by), _FIELDS).alias("contract"),
        datediff(greatest("start_date", range_start), range_start).alias("lo"),
        datediff(least("end_date", lit(last_day)), range_start).alias("hi"),
    )
    blocks = spans.withColumn("block", expr("explode(sequence(lo - lo % 64, hi, 64))"))
    coverage_mask = expr(
        "shiftleft(-1L, greatest(lo - block, 0)) & shiftrightunsigned(-1L, greatest(block + 63 - hi, 0))"
    )
    distinct_masks = blocks.groupBy(
        "block", "account_id", coverage_mask.alias("days")
    ).agg(F.min("contract").alias("contract"))
    larger_window = preceding_rows(
        Window.partitionBy("block", "account_id").orderBy("contract")
    )
    effective_mask = col("days").bitwiseAND(
        bitwise_not(fill_null(bit_or("days").over(larger_window), 0))
    )
    return (
        distinct_masks.withColumn("owned", effective_mask)
        .filter(col("owned") != 0)
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(owned & ~shiftleft(owned, 1), bit) = 1")
        .select(
            "account_id",
            date_add(range_start, col("block") + col("bit")).alias("date"),
            struct(*(f"contract.{name}" for name in _FIELDS)).alias("contract"),
        )
    )
