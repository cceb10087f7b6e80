"""Daily activated revenue for the portfolio, computed as a running sum of account status changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lag, lit, struct, when

from revpulse.functions.amounts import exact, percent_change
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_year, year_bounds
from revpulse.functions.rules import at_risk
from revpulse.operators.frames import dates_between, pad_empty_groups
from revpulse.operators.status_history import status_history
from revpulse.operators.timeline import by_account
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import ABSENT, COMMIT

_MONTH_DAYS = 30


def daily_activated_arr(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute contracted, activated and at-risk revenue for each day of a year, matching that day's snapshot.

    ``total_arr_30d`` is the 30-day moving average of contracted revenue, and ``velocity_pct`` is the percent
    change in activated revenue from 30 days earlier.
    """
    tables = resolve_tables(spark, source)
    year_start, last_day = year_bounds(year)
    first_day = year_start - timedelta(days=_MONTH_DAYS)
    changes = _signed_state_changes(status_history(tables, first_day, last_day, policy))
    sign, is_at_risk = col("sign"), col("at_risk")
    deltas = {
        "accounts": fill_null(sign, 0),
        "unactivated_accounts": when(is_at_risk, sign).otherwise(0),
        "total_arr": exact(sign * col(COMMIT)),
        "activated_arr": exact(when(~is_at_risk, sign * col(COMMIT))),
        "risk_arr": exact(when(is_at_risk, sign * col(COMMIT))),
    }
    daily = pad_empty_groups(changes, date=dates_between(first_day, last_day)).groupBy(
        "date"
    )
    daily = daily.agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    # An unpartitioned window is safe here because there is only one row per calendar day.
    window = Window.orderBy("date")
    totals = daily.withColumns({name: F.sum(name).over(window) for name in deltas})
    totals = totals.withColumns(
        {name: col(name).cast("double") for name in deltas if name.endswith("_arr")}
    )
    velocity = percent_change(
        "activated_arr", lag("activated_arr", _MONTH_DAYS).over(window)
    )
    trends = {
        "total_arr_30d": avg("total_arr").over(window.rowsBetween(1 - _MONTH_DAYS, 0)),
        "velocity_pct": fill_null(F.round(velocity, 4), 0.0),
    }
    return totals.withColumns(trends).filter(in_year(year))


def _signed_state_changes(history: DataFrame) -> DataFrame:
    """Emit the old state (``sign`` -1) and the new state (+1) whenever an account's commit or ``at_risk`` changes."""
    state = when(
        col("activation_status") != ABSENT, struct(COMMIT, at_risk().alias("at_risk"))
    )
    states = history.select("account_id", "date", state.alias("standing"))
    old, new = col("before"), col("standing")
    changed = states.withColumn("before", lag(new).over(by_account("date"))).filter(
        ~new.eqNullSafe(old)
    )
    signed_states = array(old.withField("sign", lit(-1)), new.withField("sign", lit(1)))
    return changed.select("date", inline(signed_states)).filter(col("sign").isNotNull())
