"""Format numbers for display. Nulls are preserved.

Unlike ``format_string``, ``format_number`` rounds the exact binary value to the nearest decimal and uses
half-even rounding for ties.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    quarter,
    when,
    year,
)

from revpulse.functions.basics import ColumnOrName, column, fill_null

NOT_AVAILABLE = "N/A"


def render_template(template: str, **fields: ColumnOrName) -> Column:
    """Replace each ``{name}`` placeholder in the template with the matching column, cast to string."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if field_name:
            parts.append(column(fields[field_name]).cast("string"))
    return concat(*parts)


def compact_money(dollars: ColumnOrName) -> Column:
    """Format dollars in millions (``$1.28M``), or in whole thousands (``$860K``) if below one million."""
    dollars = column(dollars)
    millions = render_template("${n}M", n=_format_number(dollars / 1_000_000, "0.00"))
    thousands = render_template("${n}K", n=_format_number(dollars / 1_000, "0"))
    return when(dollars >= 1_000_000, millions).otherwise(thousands)


def money(dollars: ColumnOrName, decimals: int = 2) -> Column:
    """Format dollars with thousands separators, e.g. ``$1,234.50``."""
    return render_template("${n}", n=format_number(dollars, decimals))


def usage_percent(pct: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, e.g. ``34.8%``. Zero usage is shown as ``0%``."""
    pct = column(pct)
    return when(pct == 0, "0%").otherwise(
        render_template("{n}%", n=_format_number(pct, "0.0"))
    )


def whole_percent(pct: ColumnOrName) -> Column:
    """Format a percentage as an integer, e.g. ``36%``.

    Truncates toward zero so that an account just below a threshold never appears to meet it.
    """
    pct = column(pct)
    return render_template("{n}%", n=_format_number(pct - pct % 1, "0"))


def signed_percent(pct: ColumnOrName) -> Column:
    """Format a percentage with an explicit sign, e.g. ``+4.2%`` or ``-20.0%``."""
    pct = column(pct)
    return render_template(
        "{sign}{n}%",
        sign=when(pct >= 0, "+").otherwise("-"),
        n=_format_number(F.abs(pct), "0.0"),
    )


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as its quarter and year, e.g. ``Q3 2026``."""
    return render_template("Q{quarter} {year}", quarter=quarter(day), year=year(day))


def fill_not_available(text: Column) -> Column:
    """Replace null text with ``N/A``."""
    return fill_null(text, NOT_AVAILABLE)


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
