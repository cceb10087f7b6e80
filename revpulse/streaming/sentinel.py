"""Daily alerting with an anchor date that advances with the feed's event time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    date_from_unix_date,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    row_number,
    size,
    unix_date,
    when,
)

from revpulse.functions.basics import case_when, fill_null
from revpulse.functions.dates import is_active_on
from revpulse.functions.rules import (
    action_text,
    activation_status,
    anomaly_flag,
    at_risk,
    consumption_pct,
)
from revpulse.operators.frames import union_by_name
from revpulse.operators.ranking import first_per_key
from revpulse.operators.ratings import colors_between
from revpulse.operators.status_history import contract_events
from revpulse.operators.timeline import by_account
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.streaming.feeds import read_timed_usage, run_stream, staged_batch
from revpulse.streaming.totals import MONTH, append_days, open_monthly_table
from revpulse.streaming.trailing_state import compute_trailing_credits
from revpulse.vocabulary import ABSENT, COMMIT

_EVENTS_SCHEMA = f"""
    account_id string, anchor_date date, event string, activation_status string, {COMMIT} double,
    consumption_pct double, flag string, action_text string
"""


def stream_moving_sentinel(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(YEAR, 1, 1),
    wait_days: int = 1,
    max_delay_days: int | None = None,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Evaluate each day as it closes, using the usage received so far, and log alerts opened, rerouted or closed.

    A day closes ``wait_days`` after it ends, measured by the feed's maximum ``reported_at``. All accounts are
    evaluated, so one that stops reporting still triggers an alert. Late logs and changes to accounts, contracts and
    ratings only affect days not yet evaluated. ``<output>/events`` is append-only, and ``<output>/alerts`` holds the
    latest event for each open alert; the two are committed together. A log reported more than ``max_delay_days``
    after its date does not close any day, and counts toward the days still open when it arrives.
    """
    tables = resolve_tables(spark, source)
    tables.require("accounts", "contracts", "account_health")
    folder = resolve_output_folder(spark, output, "sentinel")
    events = open_monthly_table(spark, f"{folder}/events")
    alerts = StoredTable(spark, f"{folder}/alerts", ["account_id"])

    def write_events(new_events: DataFrame, batch_id: int) -> None:
        latest_events = first_per_key(
            new_events,
            ["account_id"],
            [-unix_date("anchor_date")],
            new_events.columns[1:],
        )
        with StoredTable.together(events, alerts):
            append_days(events, new_events, batch_id, "anchor_date")
            alerts.upsert(latest_events, delete_when=isnull("flag"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits its state only if every row is consumed, even in a replayed batch.
        with staged_batch(batch, weight=size("days")) as rows:
            date_bounds = (date_from_unix_date(col("days")[index]) for index in (0, 1))
            closed_ranges = (
                rows.filter(isnull("account_id")).select(*date_bounds).collect()
            )
            if closed_ranges and not events.has_batch(batch_id):
                tables.refresh()
                totals = rows.filter(isnotnull("account_id"))
                write_events(
                    materialize(
                        detect_alert_events(
                            tables, totals, alerts.read(), *closed_ranges[0], policy
                        )
                    ),
                    batch_id,
                )

    logs = read_timed_usage(tables, files_per_batch, max_delay_days)
    if not events.exists():
        write_events(spark.createDataFrame([], _EVENTS_SCHEMA).limit(0), -1)
    run_stream(
        compute_trailing_credits(logs, first_day, policy.window_days, wait_days),
        folder,
        on_batch,
        every,
        "append",
    )
    return events.read().drop(MONTH)


def detect_alert_events(
    tables: Tables,
    totals: DataFrame,
    open_alerts: DataFrame,
    first_day: date,
    last_day: date,
    policy: ActivationPolicy,
) -> DataFrame:
    """Return an event for each day in the range on which an account's flag differs from the previous day's.

    ``totals`` holds the account rows from :func:`compute_trailing_credits`, and ``open_alerts`` holds each account's
    ``flag`` as of the day before the range. An account is only evaluated when its contract, total or rating changes.
    """
    combined = union_by_name(
        totals,
        contract_events(tables, first_day, last_day, policy),
        colors_between(tables.ratings, first_day, last_day),
        open_alerts.select(
            "account_id", lit(first_day).alias("date"), col("flag").alias("open_flag")
        ),
    ).repartition("account_id")
    # Shuffle each account's totals as a single row before exploding them into one row per day.
    exploded = combined.select(
        "*", inline_outer(arrays_zip("days", "totals")).alias("day", "credits")
    )
    changes = exploded.withColumn(
        "date", coalesce("date", date_from_unix_date("day"))
    ).drop("days", "totals")
    account_window = by_account("date")
    fill_columns = ("contract", "credits", "health_color", "open_flag")
    forward_filled = changes.withColumns(
        {
            name: last(name, ignorenulls=True).over(account_window)
            for name in fill_columns
        }
    )
    is_active = is_active_on(col("date"))
    usage_pct = consumption_pct(fill_null("credits", 0.0), policy)
    status_columns = {
        "activation_status": when(
            is_active, activation_status("date", usage_pct, policy)
        ).otherwise(ABSENT),
        COMMIT: when(is_active, col(COMMIT)),
        "consumption_pct": when(is_active, usage_pct),
    }
    previous_flag = when(
        row_number().over(account_window) == 1, col("open_flag")
    ).otherwise(lag("flag").over(account_window))
    event_type = case_when(
        [(isnull("previous"), "opened"), (isnull("flag"), "closed")], "rerouted"
    )
    return (
        forward_filled.filter(col("date") >= first_day)
        .select("*", "contract.*")
        .withColumns(status_columns)
        .withColumn(
            "flag", when(at_risk(), anomaly_flag("consumption_pct", "health_color"))
        )
        .withColumn("previous", previous_flag)
        .filter(~col("flag").eqNullSafe(col("previous")))
        .select(
            "account_id",
            col("date").alias("anchor_date"),
            event_type.alias("event"),
            *status_columns,
            "flag",
        )
        .withColumn("action_text", action_text("flag"))
    )
