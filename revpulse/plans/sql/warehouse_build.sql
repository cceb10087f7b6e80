-- uses: account_health_scorecard, dq_orphaned_usage, dq_rogue_usage, dq_shelfware
SELECT account_id, true AS known, region, total_contracted_arr, activated_arr, 0::BIGINT AS orphaned_logs,
    (SELECT count(*) FROM dq_rogue_usage r WHERE r.account_id = s.account_id) AS rogue_logs,
    account_id IN (SELECT account_id FROM dq_shelfware) AS shelfware
FROM account_health_scorecard s
UNION ALL
SELECT unknown_account_id, false, NULL, NULL, NULL, count(*), 0, false
FROM dq_orphaned_usage
GROUP BY unknown_account_id
