WITH last_ends AS (
    SELECT account_id, max(end_date) AS latest_contract_end_date
    FROM contracts SEMI JOIN accounts USING (account_id)
    GROUP BY account_id
)
SELECT log_id, account_id, date, compute_credits_consumed, latest_contract_end_date,
    (date - latest_contract_end_date)::INT AS days_after_end
FROM daily_usage_logs
JOIN last_ends USING (account_id)
WHERE days_after_end >= 90
