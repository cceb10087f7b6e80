"""Sums and ratios of dollars and credits.

Dollars are summed as decimals, so totals are independent of partitioning and reversals net to exactly zero.
Credits have far more rows and are summed as doubles scaled to millionths, which is equally exact for up to
six decimal places and avoids a decimal cast.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, rint, when

from revpulse.functions.basics import ColumnOrName, column, fill_null
from revpulse.vocabulary import COMMIT, CREDITS

MILLION = 1e6

_DECIMAL_TYPE = "decimal(38,10)"


def exact(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal, treating null as 0."""
    return fill_null(amount, 0.0).cast(_DECIMAL_TYPE)


def sum_dollars(amount: ColumnOrName = COMMIT, where: Column | None = None) -> Column:
    """Sum dollars for rows matching ``where``, returning 0 if none match."""
    return fill_null(F.sum(_only(exact(amount), where)).cast("double"), 0.0)


def to_millionths(amount: ColumnOrName) -> Column:
    """Scale credits to millionths. The result is a whole number for inputs with at most six decimal places."""
    credits = column(amount)
    scaled = credits * MILLION
    rounded = rint(scaled)
    return when(rounded / MILLION == credits, rounded).otherwise(scaled)


def credit_total(
    amount: ColumnOrName = CREDITS,
    where: Column | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Sum credits for rows matching ``where``, returning 0 if none match. Pass ``over`` for a window aggregate."""
    total = F.sum(to_millionths(_only(column(amount), where)))
    return fill_null((total if over is None else total.over(over)) / MILLION, 0.0)


def reaches(
    credits: ColumnOrName, multiplier: float, allowance: ColumnOrName
) -> Column:
    """Return whether credits are at least ``multiplier`` times an integer allowance.

    Avoids division, which could round to just below the threshold.
    """
    return to_millionths(credits) >= to_millionths(lit(multiplier)) * column(allowance)


def array_sum(amounts: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)


def round_amount(amount: ColumnOrName) -> Column:
    """Round an amount to two decimal places (half away from zero), treating null as 0."""
    return fill_null(F.round(amount, 2).cast("double"), 0.0)


def to_hundredths(amount: ColumnOrName) -> Column:
    """Convert an amount to integer hundredths (cents), rounding half away from zero."""
    return (column(amount).cast("decimal(18,2)") * 100).cast("bigint")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = column(denominator)
    return when(denominator > 0, column(numerator) / denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is not positive."""
    return ratio(column(numerator) * 100, denominator)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is not positive."""
    return ratio(column(current) - column(previous), previous) * 100


def prorated_credits(credit_days: Column) -> Column:
    """Convert ``monthly credits x days`` to a prorated allowance, assuming 12 months per 365 days."""
    return credit_days * 12 / 365


def _only(value: Column, where: Column | None) -> Column:
    return value if where is None else when(where, value)
