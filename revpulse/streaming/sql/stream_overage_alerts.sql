-- uses: account_days
WITH days AS (
    SELECT *, sum(credits) OVER (account_month ORDER BY date) AS so_far,
        sum(credits) OVER account_month AS month_credits
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM account_days)
    SEMI JOIN accounts USING (account_id)
    WINDOW account_month AS (PARTITION BY account_id, month_start)
), allowed AS (
    SELECT d.*, included_monthly_compute_credits AS monthly_credits
    FROM days d
    JOIN contracts c ON c.account_id = d.account_id AND month_start BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY d.account_id, date ORDER BY annual_commit_dollars DESC NULLS LAST, contract_id
    ) = 1
)
SELECT account_id, month_start, monthly_credits, min(date) AS crossed_on, any_value(month_credits) AS month_credits
FROM allowed
WHERE monthly_credits > 0 AND 5 * so_far >= 6 * monthly_credits
GROUP BY account_id, month_start, monthly_credits
