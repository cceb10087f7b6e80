SELECT 'csm_rep' AS table_name, count(*) AS row_count, NULL::DATE AS first_date, NULL::DATE AS last_date FROM csm_rep
UNION ALL SELECT 'accounts', count(*), NULL, NULL FROM accounts
UNION ALL SELECT 'contracts', count(*), min(least(start_date, end_date)), max(greatest(start_date, end_date)) FROM contracts
UNION ALL SELECT 'daily_usage_logs', count(*), min(date), max(date) FROM daily_usage_logs
UNION ALL SELECT 'account_health', count(*), min(date), max(date) FROM account_health
