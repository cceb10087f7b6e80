-- uses: account_days
SELECT *, (sum(estimated_logs) OVER (PARTITION BY quarter_start))::BIGINT AS quarter_logs
FROM (
    SELECT date_trunc('quarter', date)::DATE AS quarter_start, account_id, sum(logs)::BIGINT AS estimated_logs
    FROM account_days
    GROUP BY 1, 2
)
QUALIFY 200 * estimated_logs >= quarter_logs
