-- uses: scorecard_backfill
SELECT a.account_id, a.company_name, r.csm_id, r.name, r.region, s.* EXCLUDE (anchor_date, account_id)
FROM accounts a
JOIN scorecard_backfill s ON s.account_id = a.account_id AND s.anchor_date = DATE '2026-12-31'
LEFT JOIN csm_rep r ON r.csm_id = a.rep_id
