-- uses: year_end_snapshot, year_end_ratings
SELECT account_id, rep_id, annual_commit_dollars, credits AS credits_90d, health_color, rated_on,
    (SELECT max(date) FROM daily_usage_logs u
     WHERE u.account_id = s.account_id AND date <= s.anchor_date AND compute_credits_consumed > 0) AS last_used_on
FROM year_end_snapshot s
JOIN year_end_ratings USING (account_id)
WHERE consumption_pct = 0 AND health_color = 'Green'
