-- uses: quarter_snapshots
SELECT anchor_date, s.account_id, count(*) FILTER (reported_at >= anchor_date + 2) AS late_logs,
    coalesce(sum(compute_credits_consumed) FILTER (reported_at < anchor_date + 2), 0) AS credits_at_close,
    credits AS credits_final,
    CASE WHEN activation_status = 'Onboarding' THEN 'Onboarding'
         WHEN prorated_90d > 0 AND 2 * credits_at_close >= prorated_90d THEN 'Activated'
         ELSE 'Unactivated' END AS status_at_close,
    activation_status AS status_final, status_at_close <> status_final AS restated
FROM quarter_snapshots s
JOIN daily_usage_logs u ON u.account_id = s.account_id AND anchor_date - u.date BETWEEN 0 AND 89
WHERE year(anchor_date) = 2026
GROUP BY anchor_date, s.account_id, credits, prorated_90d, activation_status
HAVING late_logs > 0
