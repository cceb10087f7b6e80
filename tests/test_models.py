"""Tests that evaluate the models on held-out data against simple baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from revpulse.models.churn import churn_risk_model
from revpulse.models.colors import pulse_color_model
from revpulse.models.reports import read_report
from revpulse.models.risk_score import account_risk_score
from revpulse.models.usage_patterns import usage_shape_clusters
from revpulse.plans.dashboard import snapshot_master
from revpulse.plans.triage import route_anomalies
from revpulse.sources.schemas import CSV_SCHEMAS
from revpulse.sources.tables import FrameTables, ParquetTables
from tests.comparison import assert_same_rows, query, rows
from tests.datasets import ANCHOR, account, days_before_anchor, contract, log

RENEWAL_CASES_SQL = """
    SELECT account_id, count(*) FILTER (at_horizon) = 0 AS churned
    FROM (
        SELECT account_id, DATE '{cutoff}' BETWEEN start_date AND end_date AS at_cutoff,
            DATE '{horizon}' BETWEEN start_date AND end_date AS at_horizon
        FROM contracts SEMI JOIN accounts USING (account_id)
    )
    GROUP BY account_id
    HAVING count(*) FILTER (at_cutoff) > 0 AND count(*) FILTER (at_cutoff AND at_horizon) = 0
"""

HELD_OUT_RATINGS_SQL = """
    SELECT account_id, date, health_color,
        (SELECT sum(compute_credits_consumed) FROM daily_usage_logs u
         WHERE u.account_id = e.account_id AND u.date BETWEEN e.date - 29 AND e.date)
        / (SELECT max(included_monthly_compute_credits) FROM contracts c
           WHERE c.account_id = e.account_id AND e.date BETWEEN start_date AND end_date
               AND included_monthly_compute_credits > 0) AS pace
    FROM (
        SELECT account_id, date, min(health_color) AS health_color
        FROM account_health SEMI JOIN accounts USING (account_id)
        WHERE health_color IN ('Green', 'Yellow', 'Red') AND date BETWEEN '2026-10-01' AND '2026-12-31'
        GROUP BY account_id, date
    ) e
"""

MONTHLY_CREDITS_SQL = """
    SELECT account_id, month(date) AS month, greatest(sum(compute_credits_consumed), 0) AS credits
    FROM daily_usage_logs SEMI JOIN accounts USING (account_id)
    WHERE year(date) = 2026
    GROUP BY 1, 2
"""


def area_under_roc(scores, labels):
    ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scores) - num_positives)
    )


def override_tables(spark, path, **overrides):
    tables = ParquetTables(spark, path)
    return FrameTables(
        spark, **{name: overrides.get(name, tables[name]) for name in CSV_SCHEMAS}
    )


@pytest.mark.parametrize("tables", ["awkward", "five_accounts", "empty"])
def test_models_score_every_case_with_little_or_no_training_data(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    churn_df = churn_risk_model(spark, source)
    renewal_cases = query(
        source, RENEWAL_CASES_SQL.format(cutoff="2026-06-30", horizon="2026-12-31")
    )
    assert_same_rows(churn_df.drop("churn_probability").toArrow(), renewal_cases)
    assert all(
        0 <= probability <= 1 for (probability,) in rows(churn_df, "churn_probability")
    )

    colors_df = pulse_color_model(spark, source)
    assert_same_rows(
        colors_df.drop("predicted_color").toArrow(),
        query(source, HELD_OUT_RATINGS_SQL).drop_columns("pace"),
    )
    assert set(rows(colors_df, "predicted_color")) <= {
        ("Green",),
        ("Yellow",),
        ("Red",),
    }

    accounts_with_usage = query(
        source,
        f"SELECT DISTINCT account_id FROM ({MONTHLY_CREDITS_SQL}) WHERE credits > 0",
    )
    assert_same_rows(
        usage_shape_clusters(spark, source).select("account_id").toArrow(),
        accounts_with_usage,
    )


def test_churn_scores_rank_as_well_as_utilization_and_are_calibrated(
    spark, large, output
):
    scored_df = churn_risk_model(spark, large, output=output)
    cases = scored_df.join(
        snapshot_master(spark, large, quarter="Q2"), "account_id"
    ).toPandas()
    auc = area_under_roc(cases.churn_probability, cases.churned)
    assert auc >= area_under_roc(-cases.consumption_pct, cases.churned) - 0.05
    assert read_report(spark, output)["area_under_roc"] == pytest.approx(auc, abs=0.005)
    historical_cases = query(
        large, RENEWAL_CASES_SQL.format(cutoff="2025-12-31", horizon="2026-06-30")
    ).to_pandas()
    assert cases.churn_probability.mean() == pytest.approx(
        historical_cases.churned.mean(), abs=0.1
    )


def test_churn_scores_have_no_data_leakage_after_cutoff(spark, medium):
    tables = ParquetTables(spark, medium)
    cutoff = date(2026, 6, 30)
    as_of_cutoff = override_tables(
        spark,
        medium,
        contracts=tables.contracts.where(col("start_date") <= cutoff),
        daily_usage_logs=tables.usage.where(col("date") <= cutoff),
        account_health=tables.ratings.where(col("date") <= cutoff),
    )
    full_df, cutoff_df = (
        churn_risk_model(spark, source).drop("churned")
        for source in (medium, as_of_cutoff)
    )
    assert_same_rows(full_df.toArrow(), cutoff_df.toArrow())


def test_color_model_outperforms_fixed_threshold_baseline(spark, medium, output):
    predictions = pulse_color_model(spark, medium, output=output).toPandas()
    examples = query(medium, HELD_OUT_RATINGS_SQL).to_pandas()
    pace = examples.pace.fillna(0)
    baseline_colors = np.select(
        [pace < 0.25, (pace >= 0.55) & (pace < 1.15)], ["Red", "Green"], "Yellow"
    )
    baseline_accuracy = (baseline_colors == examples.health_color).mean()
    accuracy = (predictions.predicted_color == predictions.health_color).mean()
    assert len(predictions) == len(examples)
    assert accuracy > baseline_accuracy
    expected_metrics = {
        "examples": len(examples),
        "share_right": accuracy,
        "share_right_by_bands": baseline_accuracy,
    }
    assert read_report(spark, output) == pytest.approx(expected_metrics)


def test_color_model_ignores_held_out_labels(spark, small):
    color = col("health_color")
    held_out = (col("date") >= date(2026, 10, 1)) & color.isin("Green", "Yellow")
    relabeled_df = ParquetTables(spark, small).ratings.withColumn(
        "health_color", when(held_out, "Red").otherwise(color)
    )
    sources = (small, override_tables(spark, small, account_health=relabeled_df))
    expected, actual = (
        rows(pulse_color_model(spark, source).drop("health_color"))
        for source in sources
    )
    assert expected == actual


@pytest.mark.parametrize(
    ("tables", "starts", "clusters"),
    [("medium", 5, 6), ("large", 5, 6), ("medium", 0, 4)],
)
def test_cluster_inertia_is_at_most_peak_quarter_baseline(
    spark, request, output, monkeypatch, tables, starts, clusters
):
    monkeypatch.setattr("revpulse.models.usage_patterns._MAX_STARTS", starts)
    source = request.getfixturevalue(tables)
    actual = (
        usage_shape_clusters(spark, source, output=output)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    monthly = (
        query(source, MONTHLY_CREDITS_SQL)
        .to_pandas()
        .pivot(index="account_id", columns="month", values="credits")
    )
    monthly = monthly.fillna(0)[monthly.sum(axis=1) > 0]
    usage_shapes = monthly.div(monthly.sum(axis=1), axis=0)
    assert list(actual.index) == list(monthly.index)
    assert np.allclose(actual.total_credits, monthly.sum(axis=1))
    assert (
        actual.peak_quarter
        == monthly.to_numpy().reshape(-1, 4, 3).sum(axis=2).argmax(axis=1) + 1
    ).all()

    def get_centroid_distances(labels):
        return np.linalg.norm(
            usage_shapes - usage_shapes.groupby(labels).transform("mean"), axis=1
        )

    assert np.allclose(actual.distance, get_centroid_distances(actual.cluster))
    assert (actual.distance**2).sum() <= (
        get_centroid_distances(actual.peak_quarter) ** 2
    ).sum()
    centroids = usage_shapes.groupby(actual.cluster).mean().to_numpy()
    min_distances = np.linalg.norm(
        usage_shapes.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.isclose(actual.distance, min_distances).mean() >= 0.9
    assert set(actual.cluster) == set(range(clusters))
    reported_clusters = read_report(spark, output)["clusters"]
    assert [cluster["accounts"] for cluster in reported_clusters] == list(
        actual.groupby("cluster").size()
    )
    assert np.allclose(
        [cluster["mean_shape"] for cluster in reported_clusters], centroids
    )


def test_every_flagged_account_has_score_in_range(spark, awkward):
    scores = account_risk_score(spark, awkward)
    assert rows(scores, "account_id", "flag") == rows(
        route_anomalies(spark, awkward), "account_id", "flag"
    )
    assert all(
        0 <= row.health_score <= 100 and row.risk_severity and row.exposure_arr >= 0
        for row in scores.collect()
    )


def test_scores_and_severities_of_typical_accounts(spark, make_tables):
    logs = {
        "silent": [],
        "dropped": [(100, 300.0), (0, 30.0)],
        "weak": [(15, 15.0)],
        "close": [(0, 140.0)],
    }
    logs["brink"] = [(0, 149.75)]
    source = make_tables(
        accounts=[account(key) for key in logs],
        contracts=[contract(key, key, "2026-01-01", ANCHOR) for key in logs],
        daily_usage_logs=[
            log(key, days_before_anchor(days), credits)
            for key in logs
            for days, credits in logs[key]
        ],
        account_health=[
            ("Green", key, ANCHOR, 5.0) for key in ("silent", "close", "brink")
        ],
    )
    assert rows(
        account_risk_score(spark, source),
        "health_score",
        "account_id",
        "risk_severity",
        "exposure_arr",
    ) == [
        (0, "silent", "API Inactive", 1000),
        (35, "dropped", "Severe Drop", 825),
        (38, "weak", "High Risk", 810),
        (97, "close", "Stagnant", 515),
        (99, "brink", "Stagnant", 505),
    ]
