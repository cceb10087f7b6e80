-- uses: account_days
SELECT d.account_id, d.date, d.credits, sum(e.credits) FILTER (d.date - e.date < 30) AS credits_30d,
    sum(e.credits) AS credits_90d
FROM account_days d
JOIN account_days e ON e.account_id = d.account_id AND e.date BETWEEN d.date - 89 AND d.date
GROUP BY d.account_id, d.date, d.credits
