-- uses: year_end_snapshot
SELECT s.account_id, rep_id, annual_commit_dollars, consumption_pct,
    100 * coalesce(sum(d.credits), 0) / included_monthly_compute_credits AS recent_pct
FROM year_end_snapshot s
LEFT JOIN account_days d ON d.account_id = s.account_id AND d.date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
WHERE activation_status = 'Activated'
GROUP BY s.account_id, rep_id, annual_commit_dollars, consumption_pct, included_monthly_compute_credits
HAVING recent_pct < 50
