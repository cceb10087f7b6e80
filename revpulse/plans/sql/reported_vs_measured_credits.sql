-- uses: account_days
WITH reports AS (
    SELECT account_id, date, max(compute_credits_consumed) AS reported_credits
    FROM account_health SEMI JOIN accounts USING (account_id)
    WHERE date IS NOT NULL
    GROUP BY account_id, date
)
SELECT r.account_id, r.date, reported_credits, coalesce(sum(d.credits), 0) AS measured_credits,
    reported_credits - measured_credits AS difference,
    coalesce(reported_credits > 0 AND measured_credits = 0, false) AS phantom_usage
FROM reports r
LEFT JOIN account_days d ON d.account_id = r.account_id AND d.date BETWEEN r.date - 6 AND r.date
GROUP BY r.account_id, r.date, reported_credits
