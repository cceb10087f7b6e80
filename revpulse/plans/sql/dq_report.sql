-- uses: dq_orphaned_usage, audit_orphan_ids, dq_rogue_usage, dq_shelfware, dq_invalid_values
WITH findings AS (
    SELECT test_name AS found FROM dq_orphaned_usage
    UNION ALL SELECT 'orphaned_account_ids' FROM audit_orphan_ids
    UNION ALL SELECT test_name FROM dq_rogue_usage
    UNION ALL SELECT test_name FROM dq_shelfware
    UNION ALL SELECT check_name FROM dq_invalid_values
), checks AS (
    SELECT unnest(['orphaned_usage', 'orphaned_account_ids', 'rogue_out_of_contract_usage', 'shelfware_zero_usage',
                   'contract_dates', 'negative_commit', 'negative_usage']) AS check_name
)
SELECT check_name, count(found) AS offenders, count(found) = 0 AS passed
FROM checks
LEFT JOIN findings ON found = check_name
GROUP BY check_name
