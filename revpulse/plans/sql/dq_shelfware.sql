-- uses: audit_never_used
SELECT 'shelfware_zero_usage' AS test_name, account_id, company_name, count(*) AS active_contracts,
    sum(annual_commit_dollars) AS total_active_commit_dollars
FROM audit_never_used
JOIN contracts USING (account_id)
WHERE annual_commit_dollars > 50000 AND start_date <= DATE '2026-12-31' AND end_date >= DATE '2026-12-31'
GROUP BY account_id, company_name
