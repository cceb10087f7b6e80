"""Trend forecasting and clustering of accounts' monthly usage over a year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
    zip_with,
)

from revpulse.functions.amounts import array_sum, credit_total
from revpulse.functions.dates import QUARTERS, in_year
from revpulse.models.reports import publish_report
from revpulse.operators.joins import filter_known_accounts
from revpulse.operators.usage import MONTHS, credits_by_month
from revpulse.policy import YEAR
from revpulse.sources.scratch import materialize
from revpulse.sources.tables import Source, resolve_tables
from revpulse.vocabulary import CREDITS

# Maximum k-means initializations to try while the cost exceeds the baseline of grouping by peak quarter.
# If all do worse, fall back to refining the peak-quarter groups.
_MAX_STARTS = 5
_MAX_ITERATIONS = 20


def usage_trend_forecast(
    spark: SparkSession, source: Source, *, year: int = YEAR, min_months: int = 3
) -> DataFrame:
    """Fit a linear trend to each account's monthly usage and forecast the next quarter's credits.

    The series runs from the account's first month with a log through December. Least squares needs only
    two sums over the series, so the fit is a single aggregation and missing months need no zero-filling.
    """
    tables = resolve_tables(spark, source)
    month = F.month("date")
    sums = (
        tables.usage.filter(in_year(year))
        .groupBy("account_id")
        .agg(
            (13 - F.min(month)).alias("months"),
            credit_total().alias("total"),
            credit_total(month * col(CREDITS)).alias("weighted"),
        )
    )
    months = col("months")
    mean_month = 12 - (months - 1) / 2
    slope = (col("weighted") - mean_month * col("total")) / (
        months * (months * months - 1) / 12
    )
    intercept = col("total") / months - slope * mean_month
    forecast = sum(
        greatest(intercept + slope * future_month, lit(0.0))
        for future_month in (13, 14, 15)
    )
    fitted = {"slope": slope, "intercept": intercept, "next_quarter_credits": forecast}
    series = filter_known_accounts(
        sums.filter(months >= max(min_months, 2)), tables.accounts
    )
    return series.select(
        "account_id",
        months,
        *(F.round(value, 6).alias(name) for name, value in fitted.items())
    )


def usage_shape_clusters(
    spark: SparkSession,
    source: Source,
    *,
    year: int = YEAR,
    clusters: int = 6,
    output: str | None = None
) -> DataFrame:
    """Cluster accounts by usage shape to find patterns such as steady, ramping or spike-and-drop.

    A shape is the account's twelve monthly totals normalized to sum to 1, so it is scale-invariant. ``distance``
    is the Euclidean distance to the cluster centroid. Each cluster's size and centroid are reported.
    """
    tables = resolve_tables(spark, source)
    monthly_usage = filter_known_accounts(
        credits_by_month(tables.usage.filter(in_year(year)), year), tables.accounts
    )
    clustered = _with_cluster(materialize(usage_shapes(monthly_usage)), clusters)
    profiles = materialize(group_profiles(clustered, "cluster"))
    publish_report(
        spark,
        output,
        "usage-clusters",
        {"clusters": [row.asDict() for row in sorted(profiles.take(clusters))]},
    )
    distance = sqrt(_squared_distance(col("mean_shape")))
    return clustered.join(broadcast(profiles), "cluster").select(
        "account_id",
        "total_credits",
        "peak_quarter",
        "cluster",
        distance.alias("distance"),
    )


def usage_shapes(monthly_usage: DataFrame) -> DataFrame:
    """Compute ``total_credits``, ``peak_quarter`` and ``shape`` for accounts with usage; negative months count as 0."""
    quarterly_totals = array(
        *(array_sum(F.slice("used", first_month, 3)) for first_month in MONTHS[::3])
    )
    return (
        monthly_usage.withColumn(
            "used", transform("by_month", lambda credits: greatest(credits, lit(0.0)))
        )
        .withColumns({"total_credits": array_sum("used"), "quarters": quarterly_totals})
        .filter(col("total_credits") > 0)
        .select(
            "account_id",
            "total_credits",
            array_position("quarters", array_max("quarters"))
            .cast("int")
            .alias("peak_quarter"),
            transform("used", lambda credits: credits / col("total_credits")).alias(
                "shape"
            ),
        )
    )


def group_profiles(shapes: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size (``accounts``), centroid (``mean_shape``) and sum of squared errors (``spread``)."""
    monthly_shares = [col("shape")[month - 1] for month in MONTHS]
    return shapes.groupBy(group_col).agg(
        count("*").alias("accounts"),
        array(*map(avg, monthly_shares)).alias("mean_shape"),
        (count("*") * sum(map(var_pop, monthly_shares))).alias("spread"),
    )


def _with_cluster(shapes: DataFrame, num_clusters: int) -> DataFrame:
    baseline_cost = (
        group_profiles(shapes, "peak_quarter").agg(F.sum("spread")).first()[0]
    )
    if baseline_cost is None:
        return shapes.withColumn("cluster", lit(0))
    features_df = shapes.withColumn("features", array_to_vector(col("shape")))
    for seed in range(_MAX_STARTS):
        # Only the row solver handles fewer distinct shapes than clusters.
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
        ).fit(features_df)
        if model.summary.trainingCost <= baseline_cost or num_clusters < len(QUARTERS):
            return model.transform(features_df)
    return _refine_clusters(shapes, col("peak_quarter") - 1)


def _refine_clusters(shapes: DataFrame, assignment: Column) -> DataFrame:
    """Run Lloyd's algorithm from an initial cluster assignment. The sum of squared errors never increases."""
    centroids = None
    for _ in range(_MAX_ITERATIONS):
        profiles = group_profiles(
            shapes.withColumn("cluster", assignment), "cluster"
        ).collect()
        previous, centroids = centroids, {
            row.cluster: [round(share, 12) for share in row.mean_shape]
            for row in profiles
        }
        if centroids == previous:
            break
        distances = (
            struct(_squared_distance(lit(centroid)), lit(i).alias("n"))
            for i, centroid in centroids.items()
        )
        assignment = array_min(array(*distances))["n"]
    return shapes.withColumn("cluster", assignment)


def _squared_distance(centroid: Column) -> Column:
    return array_sum(zip_with("shape", centroid, lambda x, mean: (x - mean) ** 2))
