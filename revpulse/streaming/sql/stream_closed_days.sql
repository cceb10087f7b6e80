-- Holds for a feed that comes in one batch or in order of reported_at.
WITH timed AS (
    SELECT *, reported_at::DATE - date BETWEEN 0 AND 1 AS punctual
    FROM daily_usage_logs
    WHERE account_id IS NOT NULL AND date IS NOT NULL
)
SELECT account_id, date, if(punctual, 'close', 'correction') AS entry_type,
    count(*) AS logs, coalesce(sum(compute_credits_consumed), 0) AS credits
FROM timed
WHERE NOT punctual OR date + 1 < (SELECT max(date) FROM timed WHERE punctual)
GROUP BY ALL
