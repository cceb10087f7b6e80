-- uses: account_days
WITH centres AS (
    SELECT account_id, median(credits) AS median_credits
    FROM account_days SEMI JOIN accounts USING (account_id)
    GROUP BY account_id
    HAVING count(*) >= 20
), spreads AS (
    SELECT account_id, median_credits, median(abs(credits - median_credits)) AS mad
    FROM account_days JOIN centres USING (account_id)
    GROUP BY account_id, median_credits
)
SELECT account_id, date, credits, median_credits, mad, 0.6745 * (credits - median_credits) / mad AS score
FROM account_days
JOIN spreads USING (account_id)
WHERE mad > 0 AND abs(score) > 3.5
