-- uses: route_anomalies
WITH alerts AS (
    SELECT region, flag, dollars,
        EXISTS (
            FROM agent_actions a WHERE a.account_id = s.account_id AND anchor_date - queued_at::DATE BETWEEN 0 AND 29
        ) AS contacted
    FROM year_end_snapshot s
    JOIN route_anomalies USING (account_id)
)
SELECT region, flag, count(*) AS alerts, count(*) FILTER (contacted) AS with_outreach,
    sum(dollars)::DOUBLE AS risk_arr, sum(if(contacted, 0, dollars))::DOUBLE AS unattended_arr
FROM alerts
GROUP BY region, flag
