-- uses: route_anomalies, detect_spike_drop
WITH kinds AS (
    SELECT if(d.account_id IS NOT NULL AND r.flag <> 'Critical Data Discrepancy', 'Spike & Drop', r.flag) AS flag,
        count(*) AS accounts, coalesce(sum(r.annual_commit_dollars), 0) AS risk_arr
    FROM route_anomalies r
    LEFT JOIN detect_spike_drop d ON d.account_id = r.account_id
    GROUP BY 1
)
SELECT *, 100 * accounts / sum(accounts) OVER () AS account_share_pct,
    if(sum(risk_arr) OVER () > 0, 100 * risk_arr / sum(risk_arr) OVER (), 0) AS arr_share_pct
FROM kinds
