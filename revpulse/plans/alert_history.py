"""Alert lifecycle history for a year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lead,
)

from revpulse.functions.amounts import sum_dollars, percent
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import in_year, year_bounds
from revpulse.functions.rules import anomaly_flag, at_risk
from revpulse.operators.joins import join_on
from revpulse.operators.ratings import daily_colors
from revpulse.operators.status_history import status_history
from revpulse.operators.timeline import as_of_join, by_account
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.stored import write_stored
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import ABSENT, ACTIVATED, COMMIT

STILL_OPEN = "Open"


def alert_episodes(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Replay a year of daily alerting and write each alert with its trigger, outreach and outcome.

    An alert is a run of consecutive days on which an account is unactivated. Its flag and commit come from the
    first day. Its ``outcome`` is the status on the day after it ends, or ``Open`` if it lasts through year end.
    """
    return write_stored(
        _alert_episodes(resolve_tables(spark, source), year, policy),
        resolve_output_folder(spark, output, "alert-episodes"),
    )


def alert_response(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Summarize a year's alerts by flag: outreach count, time to outreach, and recovery rates with and without it.

    Recovery rates cover closed alerts only. Longer alerts get more outreach, so the rates are descriptive, not
    causal. ``lost_unattended_arr`` is the ARR of accounts whose contracts lapsed during an alert with no outreach.
    """
    has_outreach = col("actions") > 0
    outcome = col("outcome")

    def recovery_pct(condition: Column) -> Column:
        return percent(
            count_if(condition & (outcome == ACTIVATED)),
            count_if(condition & (outcome != STILL_OPEN)),
        )

    return (
        _alert_episodes(resolve_tables(spark, source), year, policy)
        .groupBy("flag")
        .agg(
            count("*").alias("alerts"),
            count_if(has_outreach).alias("with_outreach"),
            avg(datediff("first_action_on", "opened_on")).alias(
                "mean_days_to_outreach"
            ),
            recovery_pct(has_outreach).alias("recovered_with_outreach_pct"),
            recovery_pct(~has_outreach).alias("recovered_without_pct"),
            sum_dollars(where=~has_outreach & (outcome == ABSENT)).alias(
                "lost_unattended_arr"
            ),
        )
    )


def _alert_episodes(tables: Tables, year: int, policy: ActivationPolicy) -> DataFrame:
    first_day, last_day = year_bounds(year)
    status = col("activation_status")
    window = by_account("date")
    history = status_history(tables, first_day, last_day, policy).withColumn(
        "before", lag(status).over(window)
    )
    end_columns = {
        "last_open_on": fill_null(date_sub(lead("date").over(window), 1), last_day),
        "outcome": fill_null(lead(status).over(window), STILL_OPEN),
    }
    runs = (
        history.filter(~status.eqNullSafe(col("before")))
        .withColumns(end_columns)
        .filter(at_risk())
    )
    alerts = as_of_join(
        runs,
        daily_colors(tables.ratings.filter(col("date") <= last_day)),
        "health_color",
    ).select(
        "account_id",
        col("date").alias("opened_on"),
        "last_open_on",
        anomaly_flag("consumption_pct", "health_color").alias("flag"),
        COMMIT,
        "outcome",
    )
    actions = tables["agent_actions"].select(
        "account_id", col("queued_at").cast("date").alias("date")
    )
    daily_actions = actions.filter(in_year(year)).groupBy("account_id", "date").count()
    during_alert = col("date").between(col("opened_on"), col("last_open_on"))
    return (
        join_on(alerts, daily_actions, ["account_id"], "left", during_alert)
        .groupBy(*alerts.columns)
        .agg(
            fill_null(F.sum("count"), 0).alias("actions"),
            F.min("date").alias("first_action_on"),
        )
    )
