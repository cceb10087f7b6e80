WITH orphans AS (
    SELECT account_id, count(*) AS logs, coalesce(sum(compute_credits_consumed), 0) AS credits,
        min(date) AS first_date, max(date) AS last_date
    FROM daily_usage_logs
    ANTI JOIN accounts USING (account_id)
    GROUP BY account_id
)
SELECT o.*,
    (SELECT min(a.account_id) FROM accounts a
     WHERE translate(trim(a.account_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(trim(o.account_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS likely_account_id
FROM orphans o
