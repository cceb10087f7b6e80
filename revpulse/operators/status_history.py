"""Snapshot status over a date range, computed only for the dates on which it can change.

A daily snapshot would need 365 rows and 365 window sums per account per year.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, inline, last, lit, struct, when

from revpulse.functions.dates import is_active_on, in_any_window
from revpulse.functions.rules import activation_status, consumption_pct
from revpulse.operators.contracts import largest_contract_changes
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.timeline import by_account
from revpulse.operators.usage import daily_partial_sums, with_window_deltas
from revpulse.policy import ActivationPolicy
from revpulse.sources.tables import Tables
from revpulse.vocabulary import ABSENT, COMMIT


def status_history(
    tables: Tables, first_day: date, last_day: date, policy: ActivationPolicy
) -> DataFrame:
    """Return each account's status, commit and consumption percent for every ``date`` on which one may have changed.

    Values apply until the account's next date; it is absent before its first. A date may have duplicate rows.
    """
    window_args = (first_day, last_day, policy.window_days)
    daily_usage = daily_partial_sums(tables.usage.filter(in_any_window(*window_args)))
    events = with_window_deltas(
        contract_events(tables, first_day, last_day, policy), daily_usage, *window_args
    )
    running_window = by_account("date")
    states = events.select(
        "account_id",
        "date",
        F.sum("change").over(running_window).cast("double").alias("credits"),
        last("contract", ignorenulls=True).over(running_window).alias("contract"),
    )
    pct = consumption_pct("credits", policy)
    status = when(
        is_active_on(col("date")), activation_status("date", pct, policy)
    ).otherwise(ABSENT)
    return states.select("*", "contract.*").select(
        "account_id",
        "date",
        status.alias("activation_status"),
        COMMIT,
        pct.alias("consumption_pct"),
    )


def contract_events(
    tables: Tables, first_day: date, last_day: date, policy: ActivationPolicy
) -> DataFrame:
    """Return events for when a ``contract`` becomes an account's largest and when its grace period or term expires."""

    def build_event(day: Column, new_contract: Column | None = None) -> Column:
        return struct(day.alias("date"), lit(new_contract).alias("contract"))

    events = array(
        build_event(
            col("date"), new_contract=col("contract").dropFields("contract_id")
        ),
        build_event(date_add("contract.start_date", policy.grace_days)),
        build_event(date_add("contract.end_date", 1)),
    )
    changes = filter_known_accounts(
        largest_contract_changes(tables.contracts, first_day, last_day), tables.accounts
    )
    return changes.select("account_id", inline(events)).filter(
        col("date").between(first_day, last_day)
    )
