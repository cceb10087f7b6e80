"""Usage quarantine: isolates logs with unknown account ids until they can be matched to an account.

Clean and quarantined logs are partitions of one release, so each log is always in exactly one of them. A replay
writes only the released logs and the remaining quarantined logs, and records which earlier releases contain the
rest of the clean data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when
from pyspark.sql.types import StructType

from revpulse.functions.amounts import credit_total
from revpulse.functions.dates import in_window
from revpulse.functions.rules import normalize_account_id
from revpulse.operators.checks import CLEAN_SIDE, QUARANTINED_SIDE, with_side
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import lookup_join
from revpulse.operators.scorecard import AMOUNTS, scorecard_from_totals
from revpulse.operators.versions import apply_differences, differences
from revpulse.policy import ANCHOR, STANDARD_POLICY, ActivationPolicy
from revpulse.sources.formats import read_files
from revpulse.sources.releases import (
    Release,
    get_current_release,
    find_release,
    new_release,
)
from revpulse.sources.schemas import SCHEMAS
from revpulse.sources.scratch import materialize, resolve_output_folder
from revpulse.sources.stored import StoredTable
from revpulse.sources.tables import Source, Tables, resolve_tables

_LOG_SCHEMA = SCHEMAS["daily_usage_logs"]
_STORED_SCHEMA = (
    StructType(list(_LOG_SCHEMA))
    .add("original_account_id", "string")
    .add("side", "string")
)
_TOTAL_COLUMNS = ["clean_logs", "released_logs", "released_credits"]


def replay_quarantined_usage(
    spark: SparkSession,
    source: Source,
    *,
    anchor: date = ANCHOR,
    policy: ActivationPolicy = STANDARD_POLICY,
    output: str | None = None,
) -> DataFrame:
    """Release quarantined logs whose normalized id matches exactly one account, and republish the scorecard.

    ``output`` is the path ``quarantine_split`` wrote to; if no split exists, the source logs are split first.
    Matching ignores leading and trailing spaces and ASCII case. A matched log moves to the clean table and keeps
    its old id as ``original_account_id``. Only accounts whose metrics changed are written to
    ``<output>/scorecard/<anchor>``. Replays are idempotent, and an interrupted one is completed by the next run.
    """
    tables = resolve_tables(spark, source)
    path = resolve_output_folder(spark, output, "usage-quarantine")
    if find_release(spark, path) is None:
        split_usage(tables, path)
    _release_logs(tables, path)
    metrics = _replay_metrics(
        tables, _usage_totals(spark, path, anchor, policy.window_days), anchor, policy
    )
    target = StoredTable(spark, f"{path}/scorecard/{anchor}", key=["account_id"])
    if not target.exists():
        target.replace(metrics)
    elif not (
        changes := materialize(differences(target.read(), metrics, target.key))
    ).isEmpty():
        apply_differences(target, changes)
    return target.read().select(
        "account_id",
        *_TOTAL_COLUMNS,
        "credits_consumed_90d",
        "activated_arr",
        "previous_activated_arr",
    )


def split_usage(tables: Tables, path: str) -> DataFrame:
    """Publish the logs as a new release partitioned by ``side`` (clean or quarantined) and return the stored rows."""
    tagged_logs = with_side(tables.usage, tables.accounts)
    with new_release(tables.spark, path) as release:
        tagged_logs.write.partitionBy("side").parquet(release.folder)
    return read_files(tables.spark, release.folder, tagged_logs.schema)


def read_quarantine(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the clean and quarantined tables at ``path``, reflecting the latest split and subsequent replays."""
    releases = _active_releases(spark, path)
    clean = _read_side(spark, releases, CLEAN_SIDE)
    quarantined = _read_side(spark, releases[-1:], QUARANTINED_SIDE)
    return clean.select(*_LOG_SCHEMA.names), quarantined.select(*_LOG_SCHEMA.names)


def read_released(spark: SparkSession, path: str) -> DataFrame:
    """Read the logs released from quarantine since the latest split, including ``original_account_id``."""
    return _read_side(spark, _active_releases(spark, path)[1:], CLEAN_SIDE)


def _active_releases(spark: SparkSession, path: str) -> list[Release]:
    """Return the release of the latest split, followed by the releases of subsequent replays."""
    current = get_current_release(spark, path)
    return [
        *(Release(path, number) for number in current.notes.get("builds_on", [])),
        current,
    ]


def _read_side(spark: SparkSession, releases: list[Release], side: str) -> DataFrame:
    base_path = releases[0].path if releases else None
    df = read_files(
        spark,
        [release.folder for release in releases],
        _STORED_SCHEMA,
        basePath=base_path,
    )
    return df.filter(col("side") == side).select(
        *_LOG_SCHEMA.names, "original_account_id"
    )


def _release_logs(tables: Tables, path: str) -> None:
    releases = _active_releases(tables.spark, path)
    quarantined = _read_side(tables.spark, releases[-1:], QUARANTINED_SIDE)
    key_sizes = materialize(quarantined.groupBy("account_id").count())
    join_key = normalize_account_id("account_id").alias("spelling")
    candidates = tables.accounts.groupBy(join_key).agg(
        F.min("account_id").alias("meant"), count("*").alias("owners")
    )
    matched = key_sizes.select("account_id", join_key).join(
        candidates.filter(col("owners") == 1), "spelling"
    )
    corrections = materialize(matched.select("account_id", "meant"))
    if corrections.isEmpty():
        return
    is_released = isnotnull("meant")
    updates = {
        "account_id": coalesce("meant", "account_id"),
        "original_account_id": when(is_released, col("account_id")),
        "side": when(is_released, CLEAN_SIDE).otherwise(QUARANTINED_SIDE),
    }
    replayed = lookup_join(
        quarantined, corrections, ["account_id"], "left", key_sizes=key_sizes
    ).withColumns(updates)
    with new_release(tables.spark, path) as release:
        replayed.select(*_STORED_SCHEMA.names).write.partitionBy("side").parquet(
            release.folder
        )
        release.notes["builds_on"] = [previous.number for previous in releases]


def _usage_totals(spark: SparkSession, path: str, anchor: date, days: int) -> DataFrame:
    """Compute per-account ``_TOTAL_COLUMNS`` and the clean table's trailing ``credits``, current and at split time.

    Totals for the initially clean logs are computed once and stored, so later replays do not rescan those logs.
    """
    measures = [
        count("*").alias("logs"),
        credit_total(where=in_window(anchor, days)).alias("credits"),
    ]
    split_release = _active_releases(spark, path)[0]
    split_totals = StoredTable(
        spark, f"{path}/totals/{split_release.number}/{days}-days-to-{anchor}"
    )
    if not split_totals.exists():
        split_totals.replace(
            _read_side(spark, [split_release], CLEAN_SIDE)
            .groupBy("account_id")
            .agg(*measures)
        )
    released_totals = (
        read_released(spark, path)
        .groupBy("account_id")
        .agg(*measures, credit_total().alias("released"))
    )
    is_released = isnotnull("released")
    return (
        union_by_name(split_totals.read(), released_totals)
        .groupBy("account_id")
        .agg(
            lit(anchor).alias("anchor_date"),
            F.sum("logs").alias("clean_logs"),
            F.sum(when(is_released, col("logs"))).alias("released_logs"),
            credit_total("released").alias("released_credits"),
            credit_total("credits").alias("credits"),
            credit_total("credits", ~is_released).alias("credits_at_split"),
        )
    )


def _replay_metrics(
    tables: Tables, totals: DataFrame, anchor: date, policy: ActivationPolicy
) -> DataFrame:
    def score(credits_col: str) -> DataFrame:
        usage = totals.withColumn("credits", col(credits_col))
        return scorecard_from_totals(
            tables.accounts.select("account_id"),
            tables.contracts,
            usage,
            [anchor],
            policy,
        )

    baseline = score("credits_at_split").select(
        "account_id", col("activated_arr").alias("previous_activated_arr")
    )
    return (
        score("credits")
        .select("account_id", *_TOTAL_COLUMNS, *AMOUNTS)
        .fillna(0, _TOTAL_COLUMNS)
        .join(baseline, "account_id")
    )
