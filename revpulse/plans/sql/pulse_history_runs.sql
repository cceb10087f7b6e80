-- uses: rated_days
WITH runs AS (
    SELECT account_id, health_color, min(date) AS valid_from, count(*) AS days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date)
            - row_number() OVER (PARTITION BY account_id, health_color ORDER BY date) AS run
        FROM rated_days
    )
    GROUP BY account_id, health_color, run
)
SELECT account_id, valid_from, lead(valid_from) OVER history - 1 AS valid_to, health_color,
    lag(health_color) OVER history AS previous_color, days AS rated_days
FROM runs
WINDOW history AS (PARTITION BY account_id ORDER BY valid_from)
