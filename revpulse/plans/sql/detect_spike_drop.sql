-- uses: year_end_snapshot
SELECT s.account_id, annual_commit_dollars, sum(d.credits) AS prior_credits, s.credits AS recent_credits,
    prior_credits / prorated_90d AS prior_ratio, s.credits / prorated_90d AS recent_ratio
FROM year_end_snapshot s
JOIN account_days d ON d.account_id = s.account_id AND d.date BETWEEN DATE '2026-07-05' AND DATE '2026-10-02'
WHERE prorated_90d > 0
GROUP BY s.account_id, annual_commit_dollars, s.credits, prorated_90d
HAVING prior_ratio >= 0.5 AND recent_ratio < 0.25
