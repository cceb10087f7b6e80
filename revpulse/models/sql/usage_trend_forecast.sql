-- uses: account_months
WITH fitted AS (
    SELECT account_id, count(*)::INT AS months, regr_slope(credits, month) AS m, regr_intercept(credits, month) AS b
    FROM (FROM account_months QUALIFY sum(days) OVER (PARTITION BY account_id ORDER BY month) > 0)
    GROUP BY account_id
    HAVING count(*) >= 3
)
SELECT account_id, months, round(m, 6) AS slope, round(b, 6) AS intercept,
    round(greatest(b + 13 * m, 0) + greatest(b + 14 * m, 0) + greatest(b + 15 * m, 0), 6) AS next_quarter_credits
FROM fitted
