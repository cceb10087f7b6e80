-- uses: overage_invoice_lines
WITH recent AS (
    SELECT account_id, count(*) AS months_over, sum(overage_credits::DECIMAL(28, 2)) AS credits,
        coalesce(sum(amount_cents), 0) / 100 AS billed_dollars
    FROM overage_invoice_lines
    WHERE month_start BETWEEN DATE '2026-07-01' AND DATE '2026-12-01'
    GROUP BY account_id
), live AS (
    SELECT account_id, coalesce(sum(annual_commit_dollars), 0) AS contracted_arr,
        sum(included_monthly_compute_credits) AS monthly_credits
    FROM contracts
    WHERE DATE '2026-12-31' BETWEEN start_date AND end_date
    GROUP BY account_id
)
SELECT account_id, months_over, billed_dollars, contracted_arr, ceil(credits / 6)::BIGINT AS extra_monthly_credits,
    if(monthly_credits > 0, contracted_arr * extra_monthly_credits / monthly_credits, NULL) AS expansion_arr
FROM recent
JOIN live USING (account_id)
WHERE months_over >= 3
