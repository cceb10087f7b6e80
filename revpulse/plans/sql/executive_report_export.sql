-- uses: executive_scorecard
WITH recent AS (FROM daily_usage_logs WHERE date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31')
SELECT '1_Executive_Scorecard' AS sheet, count(*) AS row_count, coalesce(sum(activated_arr), 0) AS control_total
FROM executive_scorecard
UNION ALL
SELECT '2_Metric_Definitions', 7, NULL
UNION ALL
SELECT '3_Raw_Contracts', count(*), coalesce(sum(annual_commit_dollars), 0) FROM contracts
UNION ALL
SELECT '4_Raw_Usage', count(*), (SELECT coalesce(sum(compute_credits_consumed), 0) FROM recent)
FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM recent)
