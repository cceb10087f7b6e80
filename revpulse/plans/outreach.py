"""Outreach to at-risk accounts: message drafting, trial cohort assignment and impact measurement."""

import json
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    floor,
    lit,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StringType

from revpulse.errors import ConfigurationError, MissingInputError
from revpulse.functions import messages
from revpulse.functions.amounts import percent_change
from revpulse.functions.basics import column_or_default, case_when, fill_null
from revpulse.functions.display import (
    render_template,
    money,
    fill_not_available,
    whole_percent,
)
from revpulse.functions.rules import at_risk
from revpulse.operators.joins import lookup_join, filter_known_accounts
from revpulse.operators.timeline import with_usage_around
from revpulse.operators.usage import daily_partial_sums_within
from revpulse.plans.executive import executive_scorecard
from revpulse.policy import ANCHOR
from revpulse.sources import files
from revpulse.sources.formats import read_files, write_files
from revpulse.sources.releases import new_release
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.sizes import get_shuffle_partitions
from revpulse.sources.stored import StoredTable, read_stored
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import COMMIT

# Percentage of all accounts in each trial cohort; the remaining accounts are assigned to REST.
COHORT_SHARES = {"a": 5, "b": 10, "c": 15}
REST = "rest"

# Hashes are ranked within a few evenly sized buckets per task. The bucket offsets table is broadcast,
# so it is capped at 2 ** 16 rows.
_MAX_BUCKET_BITS = 16


def draft_interventions(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    scorecard: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Draft an action and a message for every unactivated account on the stored executive scorecard.

    ``scorecard`` is the path to that table; if omitted, it is built from ``source`` first. The drafts are
    written as JSON alongside a ``status.json`` with status ``success``, even if there are no drafts. If the
    scorecard is missing, an ``error`` status and message are written and ``MissingInputError`` is raised.
    """
    folder = resolve_output_folder(spark, output, "interventions")
    if scorecard is None:
        scorecard = f"{folder}/scorecard"
        executive_scorecard(spark, source, anchor=anchor, output=scorecard)
    if not StoredTable(spark, scorecard).exists():
        message = f"there is no executive scorecard at {scorecard}"
        with new_release(spark, folder) as release:
            _write_status(spark, release.folder, status="error", message=message)
        raise MissingInputError(message)
    drafts = interventions_for(read_stored(spark, scorecard))
    with new_release(spark, folder) as release:
        path = f"{release.folder}/interventions"
        write_files(drafts, path, "json")
        _write_status(spark, release.folder, status="success", interventions=path)
    return read_files(spark, path, drafts.schema, "json")


def interventions_for(scorecard: DataFrame) -> DataFrame:
    """Build intervention drafts from a scorecard.

    The id, flag and percent columns are optional, and numeric columns may be stored as strings.
    """

    def format_column(name: str, formatted: Column) -> Column:
        return fill_not_available(
            col(name) if scorecard.schema[name].dataType == StringType() else formatted
        )

    has_percent = "consumption_pct" in scorecard.columns
    account_name = fill_null("account_name", "")
    draft = messages.build_intervention(
        flag=fill_null(
            column_or_default(scorecard, "edge_case_flag", None), "Unknown Anomaly"
        ),
        name=account_name,
        commit=format_column(COMMIT, money(COMMIT)),
        percent=(
            format_column("consumption_pct", whole_percent("consumption_pct"))
            if has_percent
            else lit("0%")
        ),
    )
    account_id = column_or_default(scorecard, "account_id", None).cast("string")
    df = scorecard.filter(at_risk()).withColumns(
        {"account_id": account_id, "account": account_name, "drafted": draft}
    )
    return df.select("account_id", "account", "drafted.*")


def draft_by_action(spark: SparkSession, source: Source) -> DataFrame:
    """Draft the subject and body for every queued outreach action, selecting the template by action label."""
    tables = resolve_tables(spark, source)
    account_names = tables.accounts.select(
        "account_id", col("company_name").alias("account")
    )
    actions = lookup_join(
        tables["agent_actions"], account_names, ["account_id"], "left"
    ).fillna({"account": ""})
    return actions.withColumn(
        "template", messages.select_outreach_template("action_label")
    ).select(
        "action_id",
        "account_id",
        "account",
        "template",
        render_template(messages.OUTREACH_SUBJECT, name="account").alias("subject"),
        messages.render_outreach_body("template", "account").alias("body"),
    )


def intervention_effect(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Compare an account's usage in the ``days`` before and after each outreach action.

    ``complete`` is false until the usage logs reach the end of the post-action window.
    """
    tables = resolve_tables(spark, source)
    actions = tables["agent_actions"].withColumn("date", col("queued_at").cast("date"))
    action_days = filter_known_accounts(
        actions.select("account_id", "date").distinct(), tables.accounts
    )
    windows = {"credits_before": (-days, -1), "credits_after": (1, days)}
    date_ranges = action_days.groupBy("account_id").agg(
        date_sub(F.min("date"), days).alias("first_day"),
        date_add(F.max("date"), days).alias("last_day"),
    )
    window_usage = with_usage_around(
        action_days, daily_partial_sums_within(tables.usage, date_ranges), windows
    )
    latest_log_date = tables.usage.agg(F.max("date")).scalar()
    return lookup_join(actions, window_usage, ["account_id", "date"]).select(
        "action_id",
        "account_id",
        "action_label",
        col("date").alias("action_date"),
        *windows,
        percent_change("credits_after", "credits_before").alias("change_pct"),
        fill_null(latest_log_date >= date_add("date", days), False).alias("complete"),
    )


def cohort_split(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = 42,
    shares: Mapping[str, int] = COHORT_SHARES,
) -> DataFrame:
    """Split the accounts into disjoint random cohorts of exact sizes for playbook trials.

    Accounts are ranked by a seeded hash of their id, so the split is deterministic for the given ids and
    seed. Each cohort gets exactly its percentage of the accounts, rounded down.
    """
    if not shares or min(shares.values()) < 0 or sum(shares.values()) > 100:
        raise ConfigurationError(
            f"cohort shares must be percentages that add up to at most 100: {shares}"
        )
    accounts = resolve_tables(spark, source).accounts
    hashed = accounts.select(
        "account_id", xxhash64(lit(seed).cast("bigint"), "account_id").alias("draw")
    )
    bucket_bits = min(get_shuffle_partitions(spark).bit_length() + 2, _MAX_BUCKET_BITS)
    hashed = hashed.withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    bucket_counts = hashed.groupBy("bucket").count()
    offsets = bucket_counts.select(
        "bucket",
        (F.sum("count").over(Window.orderBy("bucket")) - col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    rank = col("before") + row_number().over(
        Window.partitionBy("bucket").orderBy("draw", "account_id")
    )
    cutoffs = accumulate(floor(col("total") * share / 100) for share in shares.values())
    cohort = case_when(
        [
            (col("rank") <= cutoff, name)
            for name, cutoff in zip(shares, cutoffs, strict=True)
        ],
        REST,
    )
    ranked = hashed.join(broadcast(offsets), "bucket").withColumn("rank", rank)
    return ranked.select("account_id", cohort.alias("cohort"))


def _write_status(spark: SparkSession, folder: str, **fields: str) -> None:
    files.write_text(spark, f"{folder}/status.json", json.dumps(fields))
