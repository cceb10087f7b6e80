-- uses: year_end_snapshot
WITH weighted AS (
    SELECT account_id, date, round(d.credits * 100)::BIGINT AS weight, round(dollars * 100)::HUGEINT AS cents
    FROM account_days d
    JOIN year_end_snapshot USING (account_id)
    WHERE year(date) = 2026 AND weight > 0 AND cents > 0
), shared AS (
    SELECT *, cents * weight // sum(weight) OVER (PARTITION BY account_id) AS share FROM weighted
)
SELECT account_id, date, weight,
    (share + if(date = max(date) OVER account, cents - sum(share) OVER account, 0))::BIGINT AS allocated_cents
FROM shared
WINDOW account AS (PARTITION BY account_id)
