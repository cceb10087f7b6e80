-- uses: quarter_snapshots
SELECT anchor_date, grouping(region) = 1 AS all_regions, grouping(segment) = 1 AS all_segments, region, segment,
    count(*) AS accounts, count(*) FILTER (activation_status = 'Unactivated') AS unactivated_accounts,
    sum(dollars)::DOUBLE AS total_arr,
    sum(if(activation_status = 'Unactivated', 0, dollars))::DOUBLE AS activated_arr,
    sum(if(activation_status = 'Unactivated', dollars, 0))::DOUBLE AS risk_arr
FROM quarter_snapshots
WHERE year(anchor_date) = 2026
GROUP BY anchor_date, CUBE (region, segment)
