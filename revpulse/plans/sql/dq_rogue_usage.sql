WITH last_ends AS (
    SELECT account_id, max(end_date) AS latest_contract_end_date
    FROM accounts LEFT JOIN contracts USING (account_id)
    GROUP BY account_id
)
SELECT 'rogue_out_of_contract_usage' AS test_name, log_id, u.account_id, date AS usage_date,
    compute_credits_consumed, latest_contract_end_date
FROM daily_usage_logs u
JOIN last_ends USING (account_id)
ANTI JOIN contracts c ON c.account_id = u.account_id AND c.start_date <= u.date AND u.date <= c.end_date
