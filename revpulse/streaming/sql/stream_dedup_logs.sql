SELECT DISTINCT log_id, account_id, date, compute_credits_consumed FROM daily_usage_logs
