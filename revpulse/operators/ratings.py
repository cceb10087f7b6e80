"""Health rating aggregations. Conflicting ratings on the same day resolve to the color that sorts first."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_date

from revpulse.operators.ranking import first_per_key, nulls_last
from revpulse.operators.usage import drop_null_keys
from revpulse.vocabulary import CREDITS, UNKNOWN_COLOR

_UNRATED = {"health_color": UNKNOWN_COLOR, "csm_reported_credits": 0.0}


def daily_colors(ratings: DataFrame) -> DataFrame:
    """Return one ``health_color`` per account id and rating date."""
    color = coalesce(F.min("health_color"), lit(UNKNOWN_COLOR))
    return (
        drop_null_keys(ratings)
        .groupBy("date", "account_id")
        .agg(color.alias("health_color"))
    )


def colors_between(ratings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return :func:`daily_colors` for a date range, with ``first_day`` holding the latest rating as of that day."""
    rated = drop_null_keys(ratings).filter(col("date") <= last_day)
    clamped = rated.withColumns(
        {"rated_on": col("date"), "date": greatest("date", lit(first_day))}
    )
    order = [-unix_date("rated_on"), *nulls_last("health_color")]
    return first_per_key(
        clamped, ["account_id", "date"], order, ["health_color"]
    ).fillna(UNKNOWN_COLOR, "health_color")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each account's latest ``rated_on``, ``health_color`` and ``csm_reported_credits``. Supports streaming."""
    order = [-unix_date("date"), *nulls_last("health_color"), *nulls_last(CREDITS)]
    latest = first_per_key(
        drop_null_keys(ratings),
        ["account_id"],
        order,
        ["date", "health_color", CREDITS],
    )
    return latest.withColumnsRenamed(
        {"date": "rated_on", CREDITS: "csm_reported_credits"}
    ).fillna(_UNRATED)


def with_pulse(df: DataFrame, ratings: DataFrame, anchor: date) -> DataFrame:
    """Add each account's latest rating as of the anchor date."""
    latest = latest_ratings(ratings.filter(col("date") <= anchor))
    return df.join(latest, "account_id", "left").fillna(_UNRATED)
