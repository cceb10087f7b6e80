SELECT if(account_id IN (SELECT account_id FROM accounts), 'clean', 'quarantined') AS side,
    log_id, account_id, date, compute_credits_consumed
FROM daily_usage_logs
