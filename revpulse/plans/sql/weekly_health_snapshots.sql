-- uses: account_months, year_days
WITH rated AS (
    SELECT *, max(if(month = 1, ratio, NULL)) OVER (PARTITION BY account_id) >= 10.8 AS burned
    FROM (SELECT *, if(monthly_credits > 0, credits / monthly_credits, 0) AS ratio FROM account_months)
)
SELECT account_id, date,
    CASE WHEN burned THEN if(month = 1, 'Green', 'Red')
         WHEN ratio < 0.25 THEN 'Red'
         WHEN ratio >= 0.55 AND ratio < 1.15 THEN 'Green'
         ELSE 'Yellow' END AS health_color,
    ratio, credits / 4.33 AS weekly_credits
FROM rated
JOIN year_days ON month(date) = month AND dayofweek(date) = dayofweek(DATE '2026-01-01')
