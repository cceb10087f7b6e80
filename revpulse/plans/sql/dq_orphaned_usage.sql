SELECT 'orphaned_usage' AS test_name, log_id, account_id AS unknown_account_id, date, compute_credits_consumed
FROM daily_usage_logs
ANTI JOIN accounts USING (account_id)
