"""Churn prediction for accounts that are due for renewal."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    floor,
    greatest,
    last_day,
    least,
    lit,
)

from revpulse.functions.amounts import credit_total, ratio
from revpulse.functions.basics import fill_null
from revpulse.functions.dates import is_active_on, in_window
from revpulse.functions.rules import at_risk
from revpulse.models.reports import publish_report
from revpulse.operators.frames import explode_values, union_by_name
from revpulse.operators.ratings import latest_ratings
from revpulse.operators.snapshot import snapshot_from_totals
from revpulse.operators.usage import trailing_usage
from revpulse.policy import STANDARD_POLICY, YEAR
from revpulse.sources.scratch import materialize
from revpulse.sources.tables import Source, Tables, resolve_tables
from revpulse.vocabulary import GREEN, MONTHLY_CREDITS, ONBOARDING, RED

# Usage features are capped at this multiple of the allowance; higher usage adds no signal about renewal.
_SATURATION = 1.5


def churn_risk_model(
    spark: SparkSession, source: Source, *, year: int = YEAR, output: str | None = None
) -> DataFrame:
    """Train a churn model on H1 renewals and score the accounts due for renewal in H2.

    A case is an account whose active contracts all end within the half-year. It is labeled as churned if no
    contract covers the period's last day. The model is a logistic regression on features as of the start of
    the period. Each score is returned with its actual label, and evaluation metrics are published.
    """
    train_cutoff = date(year - 1, 12, 31)
    test_cutoff = date(year, 6, 30)
    cases = materialize(
        renewal_cases(resolve_tables(spark, source), [train_cutoff, test_cutoff])
    )
    train_df, test_df = (
        cases.filter(col("anchor_date") == cutoff)
        for cutoff in (train_cutoff, test_cutoff)
    )
    scored = _with_churn_probability(test_df, train_df).select(
        "account_id", "churned", "churn_probability"
    )
    publish_report(spark, output, "churn-model", score_quality(scored).asDict())
    return scored


def renewal_cases(tables: Tables, cutoffs: list[date]) -> DataFrame:
    """Build ``features`` and ``churned`` for accounts due within six months of each cutoff (``anchor_date``)."""
    cutoff = col("anchor_date")
    horizon = last_day(add_months(cutoff, 6))
    labels = (
        explode_values(tables.contracts, "anchor_date", cutoffs)
        .groupBy("account_id", "anchor_date")
        .agg(
            (count_if(is_active_on(horizon)) == 0).alias("churned"),
            (count_if(is_active_on(horizon) & is_active_on(cutoff)) == 0).alias("due"),
        )
        .filter("due")
    )
    credits_30d = credit_total(where=in_window(cutoff, 30)).alias("credits_30d")
    window_days = STANDARD_POLICY.window_days
    totals = trailing_usage(tables.usage, cutoffs, window_days, credits_30d)
    ratings = (
        latest_ratings(tables.ratings.filter(in_window(day, window_days))).withColumn(
            "anchor_date", lit(day)
        )
        for day in cutoffs
    )
    join_keys = ["account_id", "anchor_date"]
    cases = snapshot_from_totals(
        tables.accounts, tables.contracts, totals, cutoffs
    ).join(labels, join_keys)
    return cases.join(union_by_name(*ratings), join_keys, "left").select(
        *join_keys, "churned", _build_features().alias("features")
    )


def score_quality(scored: DataFrame) -> Row:
    """Compute ``cases``, ``churn_rate``, ``mean_score`` and ``area_under_roc`` from a 1,000-bin score histogram."""
    bins = scored.groupBy(floor(col("churn_probability") * 1000).alias("bin")).agg(
        count_if("churned").alias("left"),
        count_if(~col("churned")).alias("stayed"),
        F.sum("churn_probability").alias("scores"),
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("bin")) - col("stayed") / 2
    positives = F.sum("left").cast("double")
    negatives = F.sum("stayed")
    metrics = bins.withColumn("outranked", negatives_below).agg(
        fill_null(positives + negatives, 0).cast("bigint").alias("cases"),
        ratio(positives, positives + negatives).alias("churn_rate"),
        ratio(F.sum("scores"), positives + negatives).alias("mean_score"),
        ratio(F.sum(col("left") * col("outranked")), positives * negatives).alias(
            "area_under_roc"
        ),
    )
    return metrics.first()


def _build_features() -> Column:
    def clip(usage_ratio: Column) -> Column:
        return greatest(least(fill_null(usage_ratio, 0.0), lit(_SATURATION)), lit(0.0))

    predictors = [
        clip(col("consumption_pct") / 100),
        clip(ratio("credits_30d", MONTHLY_CREDITS)),
        at_risk(),
        col("activation_status") == ONBOARDING,
        col("health_color").eqNullSafe(GREEN),
        col("health_color").eqNullSafe(RED),
    ]
    return array_to_vector(
        array(*(predictor.cast("double") for predictor in predictors))
    )


def _with_churn_probability(cases: DataFrame, train_df: DataFrame) -> DataFrame:
    labeled = train_df.withColumn("label", col("churned").cast("double"))
    churn_rate = labeled.agg(fill_null(avg("label"), 0.0)).first()[0]
    if churn_rate in (0.0, 1.0):
        # The training set has at most one class, so fall back to the base rate.
        return cases.withColumn("churn_probability", lit(churn_rate))
    model = LogisticRegression(regParam=0.02, tol=1e-3).fit(labeled)
    return model.transform(cases).withColumn(
        "churn_probability", vector_to_array(col("probability"))[1]
    )
