-- uses: account_days
WITH calendar AS (
    SELECT DATE '2026-01-01' + n::INT AS date FROM range(-30, 365) AS days(n)
), kept AS (
    SELECT y.date, c.*
    FROM calendar y
    JOIN (FROM contracts SEMI JOIN accounts USING (account_id)) c ON y.date BETWEEN c.start_date AND c.end_date
    QUALIFY row_number() OVER (
        PARTITION BY y.date, c.account_id ORDER BY c.annual_commit_dollars DESC NULLS LAST, c.contract_id
    ) = 1
), assessed AS (
    SELECT k.date, k.account_id, coalesce(annual_commit_dollars, 0)::DECIMAL(38, 6) AS dollars,
        coalesce(k.date - start_date < 45 OR (
            included_monthly_compute_credits > 0 AND sum(d.credits) >= 1.5 * included_monthly_compute_credits
        ), false) AS active
    FROM kept k
    LEFT JOIN account_days d ON d.account_id = k.account_id AND d.date BETWEEN k.date - 89 AND k.date
    GROUP BY k.date, k.account_id, annual_commit_dollars, start_date, included_monthly_compute_credits
), days AS (
    SELECT date, count(account_id) AS accounts, count(*) FILTER (NOT active) AS unactivated_accounts,
        coalesce(sum(dollars), 0)::DOUBLE AS total_arr,
        coalesce(sum(dollars) FILTER (active), 0)::DOUBLE AS activated_arr,
        coalesce(sum(dollars) FILTER (NOT active), 0)::DOUBLE AS risk_arr
    FROM calendar
    LEFT JOIN assessed USING (date)
    GROUP BY date
)
SELECT today.*,
    (SELECT avg(total_arr) FROM days WHERE today.date - days.date BETWEEN 0 AND 29) AS total_arr_30d,
    if(earlier.activated_arr > 0,
       round((today.activated_arr - earlier.activated_arr) / earlier.activated_arr * 100, 4), 0) AS velocity_pct
FROM days today
JOIN days earlier ON earlier.date = today.date - 30
