SELECT account_id, company_name, rep_id, count(contract_id) AS contracts, avg(annual_commit_dollars) AS avg_commit,
    coalesce(sum(annual_commit_dollars) FILTER (DATE '2026-12-31' BETWEEN start_date AND end_date), 0) AS live_commit,
    min(start_date) AS first_start_date
FROM (FROM accounts ANTI JOIN daily_usage_logs USING (account_id))
LEFT JOIN contracts USING (account_id)
GROUP BY account_id, company_name, rep_id
