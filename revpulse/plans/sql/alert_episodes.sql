-- uses: year_days, account_days, rated_days
WITH kept AS (
    SELECT y.date, c.*
    FROM year_days y
    JOIN (FROM contracts SEMI JOIN accounts USING (account_id)) c ON y.date BETWEEN c.start_date AND c.end_date
    QUALIFY row_number() OVER (
        PARTITION BY y.date, c.account_id ORDER BY c.annual_commit_dollars DESC NULLS LAST, c.contract_id
    ) = 1
), assessed AS (
    SELECT k.account_id, k.date, annual_commit_dollars,
        if(included_monthly_compute_credits > 0,
           coalesce(sum(d.credits), 0) / (3 * included_monthly_compute_credits) * 100, 0) AS pct,
        CASE WHEN k.date - start_date < 45 THEN 'Onboarding' WHEN pct >= 50 THEN 'Activated' END AS cleared_as
    FROM kept k
    LEFT JOIN account_days d ON d.account_id = k.account_id AND d.date BETWEEN k.date - 89 AND k.date
    GROUP BY k.account_id, k.date, annual_commit_dollars, start_date, included_monthly_compute_credits
), runs AS (
    SELECT account_id, min(date) AS opened_on, max(date) AS last_open_on, first(pct ORDER BY date) AS pct,
        first(annual_commit_dollars ORDER BY date) AS annual_commit_dollars
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY account_id ORDER BY date))::INT AS run
        FROM assessed
        WHERE cleared_as IS NULL
    )
    GROUP BY account_id, run
)
SELECT r.account_id, opened_on, last_open_on,
    CASE WHEN r.pct = 0 AND health_color = 'Green' THEN 'Critical Data Discrepancy' WHEN r.pct = 0 THEN 'Shelfware'
         WHEN r.pct > 0 AND r.pct < 25 THEN 'Severe Under-utilization' ELSE 'Stalled Adoption' END AS flag,
    r.annual_commit_dollars,
    if(last_open_on = DATE '2026-12-31', 'Open', coalesce(n.cleared_as, 'Absent')) AS outcome,
    count(a.action_id) AS actions, min(a.queued_at::DATE) AS first_action_on
FROM runs r
ASOF LEFT JOIN rated_days h ON h.account_id = r.account_id AND r.opened_on >= h.date
LEFT JOIN assessed n ON n.account_id = r.account_id AND n.date = r.last_open_on + 1
LEFT JOIN agent_actions a ON a.account_id = r.account_id AND a.queued_at::DATE BETWEEN opened_on AND last_open_on
GROUP BY ALL
