-- uses: rated_days
WITH judged_days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', max(reported_at)::DATE - 2, INTERVAL 1 DAY))::DATE AS anchor_date
    FROM daily_usage_logs
), known_usage AS (
    SELECT account_id, anchor_date, sum(compute_credits_consumed) AS credits
    FROM daily_usage_logs
    JOIN judged_days ON anchor_date BETWEEN date AND date + 89 AND reported_at < anchor_date + 2
    GROUP BY ALL
), kept AS (
    FROM judged_days JOIN contracts ON anchor_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY anchor_date, account_id ORDER BY annual_commit_dollars DESC NULLS LAST, contract_id
    ) = 1
), measured AS (
    SELECT account_id, anchor_date, annual_commit_dollars, included_monthly_compute_credits * 3::DOUBLE AS allowance,
        CASE WHEN allowance > 0 THEN coalesce(credits, 0) / allowance * 100
             WHEN contract_id IS NOT NULL THEN 0 END AS pct,
        CASE WHEN contract_id IS NULL THEN 'Absent'
             WHEN anchor_date - start_date < 45 THEN 'Onboarding'
             WHEN pct >= 50 THEN 'Activated'
             ELSE 'Unactivated' END AS activation_status
    FROM (FROM accounts, judged_days)
    LEFT JOIN kept USING (account_id, anchor_date)
    LEFT JOIN known_usage USING (account_id, anchor_date)
), routed AS (
    SELECT m.*,
        CASE WHEN activation_status <> 'Unactivated' THEN NULL
             WHEN pct = 0 AND health_color = 'Green' THEN ['Critical Data Discrepancy', 'Audit CSM Sync']
             WHEN pct = 0 THEN ['Shelfware', 'Audit Deployment']
             WHEN pct > 0 AND pct < 25 THEN ['Severe Under-utilization', 'Schedule Exec Sync']
             ELSE ['Stalled Adoption', 'Draft Outreach Plan'] END AS route
    FROM measured m
    ASOF LEFT JOIN rated_days r ON r.account_id = m.account_id AND r.date <= m.anchor_date
)
SELECT account_id, anchor_date,
    CASE WHEN previous IS NULL THEN 'opened' WHEN route IS NULL THEN 'closed' ELSE 'rerouted' END AS event,
    activation_status, annual_commit_dollars, pct AS consumption_pct, route[1] AS flag, route[2] AS action_text
FROM (SELECT *, lag(route[1]) OVER (PARTITION BY account_id ORDER BY anchor_date) AS previous FROM routed)
WHERE route[1] IS DISTINCT FROM previous
