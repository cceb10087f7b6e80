"""Retention dashboard metrics: the account snapshot and its rollups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lag, when

from revpulse.functions.amounts import percent_change
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import quarter_end, quarter_ends
from revpulse.functions.display import (
    compact_money,
    render_template,
    quarter_label,
    signed_percent,
)
from revpulse.operators.frames import explode_values, pad_empty_groups
from revpulse.operators.ratings import with_pulse
from revpulse.operators.reps import accounts_in_slice, matches_choice, with_rep
from revpulse.operators.snapshot import headline_figures, snapshot
from revpulse.policy import STANDARD_POLICY, YEAR, ActivationPolicy
from revpulse.sources.releases import publish_json
from revpulse.sources.scratch import resolve_output_folder
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import ALL, COMMIT, CREDITS, MONTHLY_CREDITS, REGIONS, SEGMENTS

# Options for the dashboard's region and segment filters.
REGION_CHOICES = (ALL, *REGIONS)
SEGMENT_CHOICES = (ALL, *SEGMENTS, "Commercial")

# Each revenue metric is published both formatted and raw; this maps the display column to the numeric one.
_RAW_NAMES = {
    "total_arr": "total_raw",
    "activated_arr": "activated_raw",
    "risk_arr": "risk_raw",
}


def snapshot_master(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    quarter: str = "Q4",
    region: str = ALL,
    segment: str = ALL,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build a snapshot of every account under contract at quarter end.

    Each row contains the account's rep, largest active contract, trailing usage, latest rating and activation
    status, so metered usage can be compared with the rep's assessment.
    """
    return account_snapshot(
        resolve_tables(spark, source),
        quarter_end(year, quarter),
        policy,
        region,
        segment,
    )


def account_snapshot(
    tables: Tables,
    anchor: date,
    policy: ActivationPolicy,
    region: str = ALL,
    segment: str = ALL,
) -> DataFrame:
    """Build the :func:`snapshot_master` rows as of any date."""
    accounts = accounts_in_slice(tables.accounts, tables.reps, region, segment)
    df = with_pulse(
        snapshot(accounts, tables.contracts, tables.usage, [anchor], policy),
        tables.ratings,
        anchor,
    )
    return df.select(
        "account_id",
        "company_name",
        "industry",
        "rep_id",
        "csm_id",
        "name",
        "region",
        "segment",
        "contract_id",
        "start_date",
        "end_date",
        COMMIT,
        MONTHLY_CREDITS,
        col("credits").alias(CREDITS),
        "health_color",
        "csm_reported_credits",
        "prorated_90d",
        "consumption_pct",
        "activation_status",
    )


def dashboard_metrics(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    quarter: str = "Q4",
    region: str | None = None,
    segment: str | None = None,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish the headline metrics as one JSON document per filter combination.

    The metrics are contracted, activated and at-risk revenue and the number of unactivated accounts. If region or
    segment is omitted, every choice for that filter is computed in a single pass.
    """
    tables = resolve_tables(spark, source)
    choices = {
        "region": REGION_CHOICES if region is None else [region],
        "segment": SEGMENT_CHOICES if segment is None else [segment],
    }
    accounts = with_rep(tables.accounts, tables.reps)
    df = snapshot(
        accounts, tables.contracts, tables.usage, [quarter_end(year, quarter)], policy
    )
    for name, values in choices.items():
        df = _explode_filter_choices(df, name, values)
    metrics = pad_empty_groups(df, **choices).groupBy(*choices).agg(*headline_figures())
    is_empty = col("accounts") == 0
    documents = metrics.withColumnsRenamed(_RAW_NAMES).select(
        *choices,
        *_RAW_NAMES.values(),
        *(
            when(is_empty, "$0").otherwise(compact_money(raw)).alias(name)
            for name, raw in _RAW_NAMES.items()
        ),
        render_template("{count} Accounts", count="unactivated_accounts").alias(
            "anomaly_count"
        ),
    )
    return publish_json(
        documents, resolve_output_folder(spark, output, "dashboard-metrics")
    )


def executive_summary(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    region: str = ALL,
    segment: str = ALL,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Publish quarterly revenue and quarter-over-quarter activated revenue growth as JSON, ordered by quarter."""
    tables = resolve_tables(spark, source)
    anchors = quarter_ends(year)
    accounts = accounts_in_slice(tables.accounts, tables.reps, region, segment)
    df = pad_empty_groups(
        snapshot(accounts, tables.contracts, tables.usage, anchors, policy),
        anchor_date=anchors,
    )
    quarters = (
        df.groupBy("anchor_date")
        .agg(*headline_figures())
        .withColumnsRenamed(_RAW_NAMES)
    )
    previous = lag("activated_raw").over(
        Window.partitionBy(F.year("anchor_date")).orderBy("anchor_date")
    )
    growth = fill_null(percent_change("activated_raw", previous), 0.0)
    documents = quarters.withColumn("growth_raw", growth).select(
        quarter_label("anchor_date").alias("quarter"),
        *_RAW_NAMES.values(),
        "growth_raw",
        *(compact_money(raw).alias(name) for name, raw in _RAW_NAMES.items()),
        signed_percent("growth_raw").alias("growth"),
    )
    return publish_json(
        documents.sortWithinPartitions("quarter"),
        resolve_output_folder(spark, output, "executive-summary"),
    )


def slice_cube(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    policy: ActivationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Precompute the headline metrics for every quarter, region and segment, with subtotals.

    ``all_regions`` and ``all_segments`` distinguish subtotal rows from groups with a null region or segment.
    """
    tables = resolve_tables(spark, source)
    accounts = with_rep(tables.accounts, tables.reps)
    df = snapshot(accounts, tables.contracts, tables.usage, quarter_ends(year), policy)
    grouping_sets = [
        ["anchor_date", *dims]
        for dims in (["region", "segment"], ["region"], ["segment"], [])
    ]
    cube = df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping("region") == 1).alias("all_regions"),
        (grouping("segment") == 1).alias("all_segments"),
        *headline_figures(),
    )
    keys = ["anchor_date", "all_regions", "all_segments", "region", "segment"]
    return cube.select(*keys, *cube.drop(*keys).columns)


def _explode_filter_choices(
    df: DataFrame, column: str, choices: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per matching filter choice, replacing ``column`` with that choice."""
    matched = explode_values(df, "choice", choices).filter(
        matches_choice(column, col("choice"))
    )
    return matched.drop(column).withColumnRenamed("choice", column)
