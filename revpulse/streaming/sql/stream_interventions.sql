-- uses: route_anomalies
SELECT account_id, annual_commit_dollars, consumption_pct, health_color, flag, action_text FROM route_anomalies
