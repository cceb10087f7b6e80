-- uses: year_days
WITH idle AS (
    SELECT account_id, date
    FROM (FROM contracts SEMI JOIN accounts USING (account_id))
    JOIN year_days ON date BETWEEN start_date AND end_date
    EXCEPT
    SELECT account_id, date FROM daily_usage_logs WHERE compute_credits_consumed > 0
)
SELECT account_id, min(date) AS idle_from, max(date) AS idle_to, count(*)::INT AS idle_days,
    max(date) = DATE '2026-12-31' AS ongoing
FROM (SELECT *, date - (row_number() OVER (PARTITION BY account_id ORDER BY date))::INT AS streak FROM idle)
GROUP BY account_id, streak
HAVING count(*) >= 14
