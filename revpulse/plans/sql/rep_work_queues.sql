-- uses: route_anomalies
SELECT r.account_id, s.csm_id,
    (row_number() OVER (
        PARTITION BY s.csm_id ORDER BY r.annual_commit_dollars DESC NULLS LAST, r.account_id
    ))::INT AS position,
    count(*) OVER (PARTITION BY s.csm_id) AS waiting_accounts, r.annual_commit_dollars, flag, action_text
FROM route_anomalies r
JOIN snapshot_master s ON s.account_id = r.account_id
ANTI JOIN (FROM agent_actions WHERE queued_at::DATE BETWEEN DATE '2026-12-02' AND DATE '2026-12-31') acted
    ON acted.account_id = r.account_id
QUALIFY position <= 10
