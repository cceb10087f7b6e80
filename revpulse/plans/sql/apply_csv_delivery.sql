-- uses: csv_records, append_usage_exports
WITH last_records AS (
    SELECT dataset, fields AS f FROM csv_records
    WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY dataset, fields[1] ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
), merged_reps AS (
    FROM csm_rep ANTI JOIN last_records ON dataset = 'csm_rep' AND f[1] = csm_id
    UNION ALL SELECT f[1], f[2], f[3], f[4] FROM last_records WHERE dataset = 'csm_rep'
), merged_accounts AS (
    FROM accounts ANTI JOIN last_records ON dataset = 'accounts' AND f[1] = account_id
    UNION ALL SELECT f[1], f[2], f[3], f[4] FROM last_records WHERE dataset = 'accounts'
), merged_contracts AS (
    FROM contracts ANTI JOIN last_records ON dataset = 'contracts' AND f[1] = contract_id
    UNION ALL
    SELECT f[1], f[2], try_cast(f[3] AS DATE), try_cast(f[4] AS DATE), try_cast(f[5] AS DOUBLE), try_cast(f[6] AS BIGINT)
    FROM last_records WHERE dataset = 'contracts'
), merged_usage AS (
    FROM daily_usage_logs UNION ALL BY NAME FROM append_usage_exports
), merged_ratings AS (
    FROM account_health
    UNION ALL
    SELECT fields[1], fields[2], try_cast(fields[3] AS DATE), try_cast(fields[4] AS DOUBLE)
    FROM csv_records WHERE dataset = 'account_health' AND outcome = 'loaded'
), earlier AS (
    FROM {{delivery_day_snapshot}}
), later AS (
    WITH accounts AS (FROM merged_accounts), contracts AS (FROM merged_contracts),
        daily_usage_logs AS (FROM merged_usage), account_health AS (FROM merged_ratings)
    FROM {{delivery_day_snapshot}}
)
SELECT a.account_id, company_name, region, a.account_id NOT IN (SELECT account_id FROM accounts) AS is_new,
    CASE WHEN e.young IS NULL THEN 'Absent' WHEN e.young THEN 'Onboarding'
         WHEN e.credits >= e.gate THEN 'Activated' ELSE 'Unactivated' END AS status_before,
    CASE WHEN l.young IS NULL THEN 'Absent' WHEN l.young THEN 'Onboarding'
         WHEN l.credits >= l.gate THEN 'Activated' ELSE 'Unactivated' END AS status_after,
    l.contract_id, l.annual_commit_dollars, l.credits AS compute_credits_consumed, l.health_color
FROM merged_accounts a
LEFT JOIN merged_reps r ON r.csm_id = a.rep_id
LEFT JOIN earlier e ON e.account_id = a.account_id
LEFT JOIN later l ON l.account_id = a.account_id
