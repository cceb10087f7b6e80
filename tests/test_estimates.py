"""Tests that approximate aggregates stay within their error bounds and random cohorts have exact sizes."""

from collections import Counter

import numpy as np
import pytest

from revpulse.errors import ConfigurationError
from revpulse.plans.estimates import approx_active_accounts, approx_usage_percentiles
from revpulse.plans.outreach import cohort_split
from revpulse.sources.tables import FrameTables, ParquetTables
from tests.comparison import query, rows

EXACT_ACTIVE_ACCOUNTS_SQL = """
    WITH active AS (
        SELECT DISTINCT account_id, date FROM daily_usage_logs SEMI JOIN accounts USING (account_id)
        WHERE compute_credits_consumed > 0
    )
    SELECT d.day, count(*) FILTER (d.day = a.date) AS in_1, count(*) FILTER (d.day - a.date < 30) AS in_30,
        count(*) FILTER (d.day - a.date < 90) AS in_90
    FROM (
        SELECT account_id, DATE '2026-01-01' + unnest(range(365))::INT AS day
        FROM (SELECT account_id FROM accounts UNION ALL SELECT NULL)
    ) d
    ASOF LEFT JOIN active a ON a.account_id = d.account_id AND a.date <= d.day
    GROUP BY d.day
    ORDER BY d.day
"""

DAILY_VALUES_SQL = """
    SELECT industry, date_trunc('month', date)::DATE AS month_start, list(credits) AS credits
    FROM (
        SELECT industry, date, coalesce(sum(compute_credits_consumed), 0) AS credits
        FROM daily_usage_logs JOIN accounts USING (account_id)
        WHERE date IS NOT NULL
        GROUP BY account_id, industry, date
    )
    GROUP BY 1, 2
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_five_percent(spark, source):
    exact_rows = [
        tuple(row.values())
        for row in query(source, EXACT_ACTIVE_ACCOUNTS_SQL).to_pylist()
    ]
    for actual, expected in zip(
        rows(approx_active_accounts(spark, source)), exact_rows, strict=True
    ):
        assert actual[0] == expected[0]
        for estimate, count in zip(actual[1:], expected[1:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_percentile_rank_error_is_within_half_a_percent(spark, source):
    groups = query(source, DAILY_VALUES_SQL).to_pylist()
    values_by_group = {
        (group["industry"], group["month_start"]): np.array(group["credits"])
        for group in groups
    }
    estimates = approx_usage_percentiles(spark, source).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = values_by_group[row.industry, row.month_start]
        assert row.account_days == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_cohorts_have_exact_sizes(spark, source):
    cohorts = rows(cohort_split(spark, source))
    assert [(account_id,) for account_id, _ in cohorts] == rows(
        ParquetTables(spark, source).accounts, "account_id"
    )
    sizes = Counter(cohort for _, cohort in cohorts)
    assert [sizes[name] for name in "abc"] == [
        percent * len(cohorts) // 100 for percent in (5, 10, 15)
    ]


def test_cohorts_depend_only_on_ids_and_seed(spark, large, configure):
    cohorts = rows(cohort_split(spark, large))
    configure("spark.sql.shuffle.partitions", "37")
    repartitioned_df = (
        ParquetTables(spark, large).accounts.select("account_id").repartition(13)
    )
    assert (
        rows(cohort_split(spark, FrameTables(spark, accounts=repartitioned_df)))
        == cohorts
    )
    assert rows(cohort_split(spark, large, seed=43)) != cohorts
    is_sampled = [cohort != "rest" for _, cohort in cohorts]
    assert 0.45 < sum(is_sampled[: len(is_sampled) // 2]) / sum(is_sampled) < 0.55


def test_rejects_cohort_shares_above_100_percent(spark, small):
    with pytest.raises(ConfigurationError):
        cohort_split(spark, small, shares={"a": 60, "b": 50})
