-- uses: quarter_snapshots
WITH revenue AS (
    SELECT account_id,
        coalesce(sum(dollars) FILTER (DATE '2025-12-31' BETWEEN start_date AND end_date), 0) AS at_start,
        coalesce(sum(dollars) FILTER (DATE '2026-12-31' BETWEEN start_date AND end_date), 0) AS at_end,
        count(*) FILTER (DATE '2026-12-31' BETWEEN start_date AND end_date) = 0 AS churned
    FROM (SELECT *, annual_commit_dollars::DECIMAL(38, 6) AS dollars FROM contracts)
    GROUP BY account_id
)
SELECT activation_status, region, count(*) AS accounts, count(*) FILTER (churned) AS churned_accounts,
    sum(at_start)::DOUBLE AS start_arr, sum(at_end)::DOUBLE AS end_arr,
    if(start_arr > 0, 100 * end_arr / start_arr, NULL) AS nrr_pct,
    if(start_arr > 0, 100 * sum(least(at_start, at_end))::DOUBLE / start_arr, NULL) AS grr_pct
FROM quarter_snapshots
JOIN revenue USING (account_id)
WHERE anchor_date = DATE '2025-12-31'
GROUP BY activation_status, region
