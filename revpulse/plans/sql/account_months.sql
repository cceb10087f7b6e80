-- Every account's usage in each month of the year, with the credits of its primary contract.
-- uses: account_days
WITH primary_contracts AS (
    SELECT account_id, included_monthly_compute_credits AS monthly_credits
    FROM contracts
    WHERE start_date <= DATE '2026-12-31' AND end_date >= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_date, contract_id) = 1
)
SELECT a.account_id, a.month, p.monthly_credits, count(d.date) AS days, coalesce(sum(d.credits), 0) AS credits
FROM (SELECT account_id, unnest(range(1, 13)) AS month FROM accounts) a
LEFT JOIN primary_contracts p ON p.account_id = a.account_id
LEFT JOIN account_days d ON d.account_id = a.account_id AND year(d.date) = 2026 AND month(d.date) = a.month
GROUP BY a.account_id, a.month, p.monthly_credits
