"""Reporting calendar helpers and date predicates. All ranges are inclusive at both ends."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    hour,
    lit,
    minute,
    second,
    unix_date,
)

from revpulse.errors import ConfigurationError

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

SECONDS_PER_DAY = 86_400

DateOrColumn = date | Column


def month_end(year: int, month: int) -> date:
    """Return the last day of a month."""
    return date(year, month, calendar.monthrange(year, month)[1])


def month_ends(start: date, end: date) -> list[date]:
    """Return all month-end dates between ``start`` and ``end``."""
    candidates = (
        month_end(year, month)
        for year in range(start.year, end.year + 1)
        for month in range(1, 13)
    )
    return [day for day in candidates if start <= day <= end]


def quarter_end(year: int, quarter: str) -> date:
    """Return the last day of a quarter (``Q1`` to ``Q4``). Raise ``ConfigurationError`` for any other code."""
    if quarter not in QUARTERS:
        raise ConfigurationError(
            f"quarter must be one of {', '.join(QUARTERS)}, not {quarter!r}"
        )
    return month_end(year, 3 * (QUARTERS.index(quarter) + 1))


def quarter_ends(year: int) -> list[date]:
    """Return the four quarter-end dates of a year."""
    return [quarter_end(year, quarter) for quarter in QUARTERS]


def year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of a year."""
    return date(year, 1, 1), date(year, 12, 31)


def window_start(end_date: DateOrColumn, days: int) -> Column:
    """Return the start date of the trailing window of ``days`` days ending on ``end_date``."""
    return date_sub(lit(end_date), days - 1)


def in_window(end_date: DateOrColumn, days: int) -> Column:
    """Return whether a row's ``date`` is in the trailing window of ``days`` days ending on ``end_date``."""
    return in_any_window(end_date, end_date, days)


def in_any_window(
    first_end_date: DateOrColumn, last_end_date: DateOrColumn, days: int
) -> Column:
    """Return whether a row's ``date`` is in any trailing window that ends between the two given dates."""
    return col("date").between(window_start(first_end_date, days), last_end_date)


def in_year(year: int) -> Column:
    """Return whether a row's ``date`` is in ``year``, using a range filter to allow predicate pushdown."""
    return col("date").between(*year_bounds(year))


def overlaps_period(start: DateOrColumn, end: DateOrColumn) -> Column:
    """Return whether a row's date range overlaps the period from ``start`` to ``end``."""
    return (col("start_date") <= end) & (col("end_date") >= start)


def is_active_on(day: DateOrColumn) -> Column:
    """Return whether a contract is active on ``day``."""
    return overlaps_period(day, day)


def is_valid_contract() -> Column:
    """Return whether a contract has a non-null account ID and is active for at least one day."""
    return col("account_id").isNotNull() & (col("start_date") <= col("end_date"))


def reported_epoch_seconds() -> Column:
    """Convert a usage log's ``reported_at`` to integer epoch seconds, independent of the session time zone."""
    reported_at = col("reported_at")
    midnight_seconds = (
        unix_date(reported_at.cast("date")).cast("bigint") * SECONDS_PER_DAY
    )
    return (
        midnight_seconds
        + hour(reported_at) * 3600
        + minute(reported_at) * 60
        + second(reported_at)
    )


def reporting_delay(day: DateOrColumn) -> Column:
    """Return the number of calendar days from ``day`` to a usage log's ``reported_at`` date."""
    return datediff(col("reported_at").cast("date"), lit(day))


def reported_within_delay(max_delay_days: int | None) -> Column:
    """Return whether a usage log was reported at most ``max_delay_days`` after its date. ``None`` means no limit."""
    return (
        lit(True)
        if max_delay_days is None
        else reporting_delay(col("date")) <= max_delay_days
    )


def reported_after_close(day: DateOrColumn, wait_days: int) -> Column:
    """Return whether a usage log was reported more than ``wait_days`` calendar days after ``day``."""
    return reporting_delay(day) > wait_days
