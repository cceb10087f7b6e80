-- uses: merge_contract_islands
WITH used AS (
    SELECT account_id, coalesce(sum(compute_credits_consumed), 0) AS credits
    FROM daily_usage_logs
    WHERE date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'
    GROUP BY account_id
), measured AS (
    SELECT i.*, coalesce(credits, 0) AS consumed, total_monthly_credits * 3::DOUBLE AS allowance,
        if(allowance > 0, consumed / allowance * 100, 0) AS pct, DATE '2026-12-31' - effective_start_date < 45 AS young
    FROM (FROM merge_contract_islands SEMI JOIN accounts USING (account_id)) i
    LEFT JOIN used USING (account_id)
    WHERE DATE '2026-12-31' BETWEEN effective_start_date AND effective_end_date
)
SELECT account_id, effective_start_date AS period_start, total_commit_dollars AS annual_commit_dollars,
    if(young, NULL, allowance) AS prorated_90d, consumed AS consumption_90d, if(young, NULL, pct) AS consumption_pct,
    CASE WHEN young THEN 'Onboarding' WHEN pct >= 50 THEN 'Activated' ELSE 'Unactivated' END AS activation_status,
    if(young OR pct >= 50, total_commit_dollars, 0) AS activated_arr
FROM measured
UNION ALL
SELECT account_id, NULL, NULL, NULL, credits, NULL, 'Quarantined', 0 FROM used ANTI JOIN accounts USING (account_id)
