-- uses: account_days
WITH measured AS (
    SELECT action_id, q.account_id, action_label, queued_at::DATE AS action_date,
        coalesce(sum(credits) FILTER (queued_at::DATE - d.date BETWEEN 1 AND 30), 0) AS credits_before,
        coalesce(sum(credits) FILTER (d.date - queued_at::DATE BETWEEN 1 AND 30), 0) AS credits_after
    FROM agent_actions q
    SEMI JOIN accounts a ON a.account_id = q.account_id
    LEFT JOIN account_days d ON d.account_id = q.account_id
    GROUP BY action_id, q.account_id, action_label, queued_at
)
SELECT *, if(credits_before > 0, 100 * (credits_after - credits_before) / credits_before, NULL) AS change_pct,
    coalesce((SELECT max(date) FROM daily_usage_logs) - action_date >= 30, false) AS complete
FROM measured
