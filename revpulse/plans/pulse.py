"""Rep-reported health ratings (the "pulse") and how they compare with metered usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    get,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from revpulse.functions.amounts import credit_total, sum_dollars, ratio
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_window, in_year, year_bounds
from revpulse.functions.rules import at_risk, burned_in_january, color_for_usage
from revpulse.operators.contracts import primary_credits
from revpulse.operators.frames import dates_between, explode_values, pad_empty_groups
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.ratings import daily_colors, with_pulse
from revpulse.operators.reps import with_rep
from revpulse.operators.snapshot import snapshot
from revpulse.operators.timeline import as_of_join, by_account, with_usage_around
from revpulse.operators.usage import credits_by_month, daily_usage, drop_null_keys
from revpulse.policy import ANCHOR, STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import write_stored
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import (
    COLORS,
    CREDITS,
    GREEN,
    ONBOARDING,
    RED,
    STATUSES,
    UNKNOWN_COLOR,
)

WEEKS_PER_MONTH = 4.33


def weekly_health_snapshots(
    spark: SparkSession, source: Source, *, year: int = YEAR, output: str | None = None
) -> DataFrame:
    """Write a weekly health color and usage estimate for every account.

    Colors are derived from metered usage, without rep input. An account that consumed its annual credits in
    January is Green for that month and Red for the rest of the year.
    """
    tables = resolve_tables(spark, source)
    accounts = (
        tables.accounts.select("account_id")
        .join(primary_credits(tables.contracts, year), "account_id", "left")
        .join(
            credits_by_month(tables.usage.filter(in_year(year)), year),
            "account_id",
            "left",
        )
    )
    month = F.month("date")
    allowance = col("monthly_credits")
    credits = fill_null(get("by_month", month - 1), 0.0)
    utilization = fill_null(ratio(credits, allowance), 0.0)
    burn_color = when(month == 1, GREEN).otherwise(RED)
    color = when(burned_in_january(col("by_month"), allowance), burn_color).otherwise(
        color_for_usage(utilization)
    )
    weekly_health = explode_values(
        accounts, "date", dates_between(*year_bounds(year), step_days=7)
    ).select(
        "account_id",
        "date",
        color.alias("health_color"),
        utilization.alias("ratio"),
        (credits / WEEKS_PER_MONTH).alias("weekly_credits"),
    )
    return write_stored(
        weekly_health, resolve_output_folder(spark, output, "weekly-health")
    )


def pulse_vs_system(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Cross-tabulate the measured activation status against the reps' latest health color."""
    tables = resolve_tables(spark, source)
    snapshot_df = snapshot(
        tables.accounts, tables.contracts, tables.usage, [anchor], policy
    )
    rated = pad_empty_groups(
        with_pulse(snapshot_df, tables.ratings, anchor), activation_status=STATUSES
    )
    color = col("health_color")
    expected_colors = [*COLORS, UNKNOWN_COLOR]
    return rated.groupBy("activation_status").agg(
        *(count_if(color == name).alias(name.lower()) for name in expected_colors),
        count_if(~color.isin(expected_colors)).alias("other"),
        count("account_id").alias("accounts"),
    )


def rep_rating_quality(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    fresh_days: int = 28,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Measure the reliability of each rep's ratings, excluding accounts that are still onboarding.

    An account is ``unrated`` if it has no valid color in the last ``fresh_days`` days. Otherwise the rating
    is ``too_rosy`` if it is Green on an unactivated account, and ``too_gloomy`` if Red on an activated one.
    """
    tables = resolve_tables(spark, source)
    snapshot_df = snapshot(
        with_rep(tables.accounts, tables.reps),
        tables.contracts,
        tables.usage,
        [anchor],
        policy,
    )
    recent_ratings = tables.ratings.filter(in_window(anchor, fresh_days))
    rated = with_pulse(
        snapshot_df.filter(col("activation_status") != ONBOARDING),
        recent_ratings,
        anchor,
    )
    color = col("health_color")
    is_overrated = (color == GREEN) & at_risk()
    return rated.groupBy("csm_id", "name", "region").agg(
        count("*").alias("accounts"),
        count_if(~color.isin(*COLORS)).alias("unrated"),
        count_if(is_overrated).alias("too_rosy"),
        count_if((color == RED) & ~at_risk()).alias("too_gloomy"),
        sum_dollars(where=is_overrated).alias("hidden_risk_arr"),
    )


def reported_vs_measured_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Compare rep-reported weekly credits with metered usage over the same seven days.

    ``phantom_usage`` flags weeks with reported usage but no metered usage.
    """
    tables = resolve_tables(spark, source)
    reports = (
        drop_null_keys(tables.ratings)
        .groupBy("account_id", "date")
        .agg(F.max(CREDITS).alias("reported_credits"))
    )
    matched_reports = filter_known_accounts(reports, tables.accounts)
    reported = col("reported_credits")
    measured = col("measured_credits")
    return with_usage_around(
        matched_reports, daily_usage(tables.usage), {"measured_credits": (-6, 0)}
    ).withColumns(
        {
            "difference": reported - measured,
            "phantom_usage": fill_null((reported > 0) & (measured == 0), False),
        }
    )


def usage_by_pulse_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute every account's usage to its health color as of the usage date.

    ``max_rating_age_days`` measures staleness: the longest gap between a rating and the usage attributed to it.
    """
    tables = resolve_tables(spark, source)
    ratings = daily_colors(tables.ratings).withColumn(
        "rating", struct("date", "health_color")
    )
    totals = (
        as_of_join(daily_usage(tables.usage), ratings, "rating")
        .groupBy(
            "account_id",
            fill_null("rating.health_color", UNKNOWN_COLOR).alias("health_color"),
        )
        .agg(
            F.sum("logs").alias("logs"),
            credit_total("credits").alias("credits"),
            F.max(datediff("date", "rating.date")).alias("max_rating_age_days"),
        )
    )
    return filter_known_accounts(totals, tables.accounts)


def pulse_history_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse consecutive ratings of the same color into validity intervals (SCD Type 2)."""
    date_window = by_account("date")
    daily_ratings = daily_colors(resolve_tables(spark, source).ratings).withColumns(
        {
            "previous_color": lag("health_color").over(date_window),
            "days_left": count("*").over(by_account())
            - row_number().over(date_window)
            + 1,
        }
    )
    return daily_ratings.filter(
        ~col("health_color").eqNullSafe(col("previous_color"))
    ).select(
        "account_id",
        col("date").alias("valid_from"),
        date_sub(lead("date").over(date_window), 1).alias("valid_to"),
        "health_color",
        "previous_color",
        (col("days_left") - lead("days_left", default=0).over(date_window)).alias(
            "rated_days"
        ),
    )
