-- Each account's largest live contract and status at the year's quarter ends and at the end of the year before.
-- uses: year_quarter_ends, account_days
WITH kept AS (
    SELECT q.anchor_date, c.*
    FROM (FROM year_quarter_ends UNION ALL SELECT DATE '2025-12-31') q
    JOIN contracts c ON q.anchor_date BETWEEN c.start_date AND c.end_date
    QUALIFY row_number() OVER (
        PARTITION BY q.anchor_date, c.account_id ORDER BY c.annual_commit_dollars DESC NULLS LAST, c.contract_id
    ) = 1
), measured AS (
    SELECT k.*, a.company_name, a.industry, a.rep_id, r.*,
        (SELECT coalesce(sum(d.credits), 0) FROM account_days d
         WHERE d.account_id = k.account_id AND k.anchor_date - d.date BETWEEN 0 AND 89) AS credits
    FROM kept k
    JOIN accounts a ON a.account_id = k.account_id
    LEFT JOIN csm_rep r ON r.csm_id = a.rep_id
)
SELECT *,
    coalesce(annual_commit_dollars, 0)::DECIMAL(38, 6) AS dollars,
    included_monthly_compute_credits * 3::DOUBLE AS prorated_90d,
    if(prorated_90d > 0, credits / prorated_90d * 100, 0) AS consumption_pct,
    CASE WHEN anchor_date - start_date < 45 THEN 'Onboarding'
         WHEN consumption_pct >= 50 THEN 'Activated'
         ELSE 'Unactivated' END AS activation_status
FROM measured
