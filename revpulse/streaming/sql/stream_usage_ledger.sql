WITH posted AS (
    SELECT *, reported_at < date + 2 AS on_time, if(on_time, date + 2, reported_at::DATE + 1) AS posted_on
    FROM (SELECT DISTINCT * FROM daily_usage_logs)
    WHERE account_id IS NOT NULL AND date IS NOT NULL
), entries AS (
    SELECT account_id, date, posted_on, if(on_time, 'close', 'correction') AS entry_type,
        count(*) AS logs, coalesce(sum(compute_credits_consumed), 0) AS credits
    FROM posted
    WHERE posted_on <= (SELECT max(reported_at) FROM daily_usage_logs)
    GROUP BY ALL
)
SELECT *, sum(credits) OVER (PARTITION BY account_id, date ORDER BY posted_on) AS day_credits FROM entries
