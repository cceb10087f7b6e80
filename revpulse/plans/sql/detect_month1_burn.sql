-- uses: account_months
SELECT account_id, 12 * monthly_credits AS annual_credits, sum(credits) FILTER (month = 1) AS month1_credits,
    sum(credits) AS year_credits, month1_credits / annual_credits AS burn_ratio,
    if(year_credits > 0, month1_credits / year_credits, NULL) AS month1_share
FROM account_months
WHERE monthly_credits > 0
GROUP BY account_id, monthly_credits
HAVING 10 * month1_credits >= 9 * annual_credits
