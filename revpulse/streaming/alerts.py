"""Streaming jobs that create, update and delete alerts as usage arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from revpulse.functions.amounts import credit_total, reaches
from revpulse.functions.dates import in_window
from revpulse.functions.rules import OVERAGE_RATIO, at_risk
from revpulse.operators.frames import pad_empty_groups
from revpulse.operators.ratings import with_pulse
from revpulse.operators.snapshot import live_accounts, with_activation, with_route
from revpulse.operators.timeline import cumulative_rows
from revpulse.operators.usage import daily_usage, drop_null_keys
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.streaming.feeds import read_feed, run_stream
from revpulse.streaming.totals import (
    MONTH,
    upsert_totals,
    open_monthly_table,
    get_distinct_months,
    with_month,
)
from revpulse.vocabulary import COMMIT, MONTHLY_CREDITS

_ALERT_COLUMNS = (
    "account_id",
    COMMIT,
    "consumption_pct",
    "health_color",
    "flag",
    "action_text",
)
_ACCOUNT_MONTH_KEYS = ["account_id", MONTH]


def stream_interventions(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of open alerts, one per unactivated account, each with its routed action.

    Every account starts at zero usage, so one that never reports keeps its alert. Each micro-batch rescores only
    the accounts it contains and deletes the alerts of those that reach the activation threshold. Contracts and
    ratings are snapshotted on the first run. Alerts are written to ``<output>/<anchor>/alerts``.
    """
    tables = resolve_tables(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'open-alerts')}/{anchor}"
    monitored_accounts = StoredTable(spark, f"{folder}/watched")
    alerts = StoredTable(spark, f"{folder}/alerts", key=["account_id"])

    def update_alerts(accounts: DataFrame) -> None:
        scored = with_route(with_activation(accounts, policy))
        alerts.upsert(
            scored.select(*_ALERT_COLUMNS, "activation_status"), delete_when=~at_risk()
        )

    def on_batch(totals: DataFrame, _: int) -> None:
        # Spark commits the aggregation state only if every row is consumed, which a join alone does not guarantee.
        update_alerts(materialize(totals).join(monitored_accounts.read(), "account_id"))

    if not monitored_accounts.exists():
        active_accounts = live_accounts(
            tables.accounts.select("account_id"), tables.contracts, [anchor]
        )
        monitored_accounts.replace(with_pulse(active_accounts, tables.ratings, anchor))
    if not alerts.exists():
        update_alerts(monitored_accounts.read().withColumn("credits", lit(0.0)))
    logs = read_feed(tables, "daily_usage_logs", files_per_batch).filter(
        in_window(anchor, policy.window_days)
    )
    run_stream(
        drop_null_keys(logs).groupBy("account_id").agg(credit_total().alias("credits")),
        folder,
        on_batch,
        every,
    )
    return alerts.read().select(*_ALERT_COLUMNS)


def stream_overage_alerts(
    spark: SparkSession,
    source: Source,
    *,
    multiple: float = OVERAGE_RATIO,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one alert per account and month whose month-to-date usage reached ``multiple`` times its allowance.

    A late or negative log can change the date the threshold was crossed or clear the alert. Daily totals are therefore
    persisted and used to re-evaluate each account-month affected by a micro-batch. A month's credit allowance is read
    from the contracts once, when its first log arrives. Alerts are written to ``<output>/alerts``.
    """
    tables = resolve_tables(spark, source)
    folder = resolve_output_folder(spark, output, "overage-alerts")
    daily_totals = open_monthly_table(
        spark, f"{folder}/days", key=["account_id", "date"]
    )
    alerts = open_monthly_table(spark, f"{folder}/alerts", key=_ACCOUNT_MONTH_KEYS)
    allowances_table = open_monthly_table(spark, f"{folder}/allowances")

    def on_batch(logs: DataFrame, batch_id: int) -> None:
        upsert_totals(daily_totals, with_month(daily_usage(logs)), batch_id)
        affected_keys = materialize(
            with_month(drop_null_keys(logs)).select(*_ACCOUNT_MONTH_KEYS).distinct()
        )
        months = [
            date.fromisoformat(month) for month in get_distinct_months(affected_keys)
        ]
        if (
            new_months := allowances_table.missing_partitions(months)
        ) or not allowances_table.exists():
            allowances_table.append(_get_monthly_allowances(tables, new_months))
        allowances = allowances_table.read(months).join(
            affected_keys, _ACCOUNT_MONTH_KEYS, "left_semi"
        )
        crossings = find_overage_crossings(
            daily_totals.read(months), allowances, multiple
        )
        alerts.upsert(crossings, delete_when=col("crossed_on").isNull())

    run_stream(
        read_feed(tables, "daily_usage_logs", files_per_batch), folder, on_batch, every
    )
    return alerts.read()


def find_overage_crossings(
    daily_totals: DataFrame, allowances: DataFrame, multiple: float
) -> DataFrame:
    """Return each account-month's usage and the first date it reached the overage threshold (null if it never did)."""
    month_to_date = credit_total(
        "credits",
        over=cumulative_rows(Window.partitionBy(*_ACCOUNT_MONTH_KEYS).orderBy("date")),
    )
    return (
        daily_totals.join(allowances.hint("merge"), _ACCOUNT_MONTH_KEYS)
        .withColumn(
            "over_on",
            when(reaches(month_to_date, multiple, "monthly_credits"), col("date")),
        )
        .groupBy(*_ACCOUNT_MONTH_KEYS, "monthly_credits")
        .agg(
            F.min("over_on").alias("crossed_on"),
            credit_total("credits").alias("month_credits"),
        )
    )


def _get_monthly_allowances(tables: Tables, months: list[date]) -> DataFrame:
    """Return each account's positive monthly allowances, taken from its primary contract on the first of each month.

    Each month also gets a placeholder row with a null account, so a month without allowances still counts as stored.
    """
    if not months:
        return _get_monthly_allowances(tables, [ANCHOR]).limit(0)
    active_accounts = live_accounts(tables.accounts, tables.contracts, months).filter(
        col(MONTHLY_CREDITS) > 0
    )
    padded = pad_empty_groups(active_accounts, anchor_date=months)
    return padded.select(
        "account_id",
        col("anchor_date").alias(MONTH),
        col(MONTHLY_CREDITS).alias("monthly_credits"),
    )
