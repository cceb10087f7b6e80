-- uses: year_days, account_days
WITH first_contracts AS (
    FROM contracts SEMI JOIN accounts USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_date NULLS LAST, contract_id) = 1
), days AS (
    SELECT f.account_id, f.start_date, y.date, sum(d.credits) >= 1.5 * f.included_monthly_compute_credits AS passes
    FROM first_contracts f
    JOIN year_days y ON y.date >= f.start_date
    LEFT JOIN account_days d ON d.account_id = f.account_id AND d.date BETWEEN y.date - 89 AND y.date
    WHERE year(f.start_date) = 2026 AND f.included_monthly_compute_credits > 0
    GROUP BY f.account_id, f.start_date, y.date, f.included_monthly_compute_credits
)
SELECT account_id, start_date, min(date) FILTER (passes) AS activated_on,
    (activated_on - start_date)::INT AS days_to_activation, coalesce(days_to_activation < 45, false) AS within_grace
FROM days
GROUP BY account_id, start_date
