SELECT 'contract_dates' AS check_name, contract_id AS record_id, account_id, start_date AS first_date,
    end_date AS last_date, annual_commit_dollars AS amount
FROM contracts WHERE start_date >= end_date
UNION ALL
SELECT 'negative_commit', contract_id, account_id, start_date, end_date, annual_commit_dollars
FROM contracts WHERE annual_commit_dollars < 0
UNION ALL
SELECT 'negative_usage', log_id, account_id, date, date, compute_credits_consumed
FROM daily_usage_logs WHERE compute_credits_consumed < 0
