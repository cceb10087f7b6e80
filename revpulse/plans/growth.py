"""Revenue growth and retention metrics: the lagging indicators that activation predicts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    floor,
    last_day,
    months_between,
    trunc,
)

from revpulse.functions.amounts import sum_dollars, percent
from revpulse.functions.dates import (
    is_active_on,
    month_ends,
    overlaps_period,
    quarter_ends,
)
from revpulse.functions.rules import at_risk
from revpulse.operators.frames import explode_values, union_by_name, pad_empty_groups
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.snapshot import snapshot
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import ONBOARDING


def monthly_arr_bridge(
    spark: SparkSession, source: Source, *, year: int = YEAR
) -> DataFrame:
    """Break down each month's change in contracted revenue into new, expansion, reduction and churned ARR.

    An account is new if it is under contract at month end and was not a month earlier, and churned in
    the opposite case. Opening ARR plus the four signed movements equals closing ARR.
    """
    tables = resolve_tables(spark, source)
    end_dates = month_ends(date(year - 1, 12, 31), date(year, 12, 31))
    active_at_close = is_active_on(col("month_end"))
    active_at_open = is_active_on(last_day(add_months("month_end", -1)))
    contract_months_df = explode_values(
        tables.contracts.filter(overlaps_period(end_dates[0], end_dates[-1])),
        "month_end",
        end_dates[1:],
    ).filter(active_at_open | active_at_close)
    account_months_df = contract_months_df.groupBy("account_id", "month_end").agg(
        bool_or(active_at_open).alias("was_live"),
        bool_or(active_at_close).alias("is_live"),
        sum_dollars(where=active_at_open).alias("opening"),
        sum_dollars(where=active_at_close).alias("closing"),
    )
    was_live = col("was_live")
    is_live = col("is_live")
    arr_change = col("closing") - col("opening")
    movements = {
        "new_arr": ~was_live,
        "expansion_arr": was_live & is_live & (arr_change > 0),
        "reduction_arr": was_live & is_live & (arr_change < 0),
        "churned_arr": ~is_live,
    }
    return (
        pad_empty_groups(
            filter_known_accounts(account_months_df, tables.accounts),
            month_end=end_dates[1:],
        )
        .groupBy("month_end")
        .agg(
            sum_dollars("opening").alias("opening_arr"),
            *(
                sum_dollars(arr_change, condition).alias(name)
                for name, condition in movements.items()
            ),
            sum_dollars("closing").alias("closing_arr"),
        )
    )


def signup_cohort_retention(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count the accounts in each quarterly signup cohort that are under contract and activated at each quarter end.

    Comparing cohorts at the same ``quarters_since`` shows whether onboarding is improving. ``onboarding_accounts``
    is the subset of activated accounts that qualify only because they are in their grace period.
    """
    tables = resolve_tables(spark, source)
    anchors = quarter_ends(year)
    signups_df = tables.contracts.groupBy("account_id").agg(
        trunc(F.min("start_date"), "quarter").alias("cohort")
    )
    cohort_accounts_df = filter_known_accounts(signups_df, tables.accounts)
    cohort_sizes_df = explode_values(
        cohort_accounts_df.groupBy("cohort").count(), "anchor_date", anchors
    )
    snapshot_df = snapshot(
        cohort_accounts_df, tables.contracts, tables.usage, anchors, policy
    )
    return (
        union_by_name(
            cohort_sizes_df.filter(col("cohort") <= col("anchor_date")), snapshot_df
        )
        .groupBy("cohort", "anchor_date")
        .agg(
            floor(months_between("anchor_date", "cohort") / 3)
            .cast("int")
            .alias("quarters_since"),
            F.sum("count").alias("signed_accounts"),
            count("account_id").alias("live_accounts"),
            count_if(~at_risk()).alias("activated_accounts"),
            count_if(col("activation_status") == ONBOARDING).alias(
                "onboarding_accounts"
            ),
            percent(count("account_id"), F.sum("count")).alias("retained_pct"),
            sum_dollars(where=~at_risk()).alias("activated_arr"),
        )
    )
