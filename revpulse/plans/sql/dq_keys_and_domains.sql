SELECT check_name, value, count(*) AS row_count
FROM (
    SELECT 'unmatched_rep' AS check_name, rep_id AS value FROM accounts ANTI JOIN csm_rep ON csm_id = rep_id
    UNION ALL SELECT 'contract_account', account_id FROM contracts ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'health_account', account_id FROM account_health ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'region', region FROM csm_rep WHERE (region IN ('AMER', 'EMEA', 'APAC', 'LATAM')) IS NOT TRUE
    UNION ALL SELECT 'segment', segment FROM csm_rep WHERE (segment IN ('Enterprise', 'Mid-Market')) IS NOT TRUE
    UNION ALL SELECT 'health_color', health_color FROM account_health
        WHERE (health_color IN ('Green', 'Yellow', 'Red')) IS NOT TRUE
    UNION ALL SELECT 'repeated_log', log_id FROM daily_usage_logs QUALIFY count(*) OVER (PARTITION BY log_id) > 1
    UNION ALL SELECT 'repeated_rating', account_id FROM account_health
        WHERE account_id IS NOT NULL AND date IS NOT NULL QUALIFY count(*) OVER (PARTITION BY account_id, date) > 1
)
GROUP BY check_name, value
