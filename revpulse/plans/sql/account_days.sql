-- Usage per account id and day.
SELECT account_id, date, count(*) AS logs, coalesce(sum(compute_credits_consumed), 0) AS credits
FROM daily_usage_logs
WHERE account_id IS NOT NULL AND date IS NOT NULL
GROUP BY account_id, date
