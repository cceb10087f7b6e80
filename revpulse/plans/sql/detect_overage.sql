-- uses: account_months
SELECT account_id, monthly_credits, min(credits / monthly_credits) AS min_ratio,
    max(credits / monthly_credits) AS max_ratio, sum(credits - monthly_credits) AS excess_credits
FROM account_months
WHERE monthly_credits > 0
GROUP BY account_id, monthly_credits
HAVING bool_and(5 * credits >= 6 * monthly_credits)
