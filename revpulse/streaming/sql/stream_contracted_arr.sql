-- uses: merge_contract_changes
SELECT csm_id, region, count(*) AS live_contracts, count(DISTINCT account_id) AS accounts,
    coalesce(sum(annual_commit_dollars), 0) AS contracted_arr
FROM merge_contract_changes
JOIN accounts USING (account_id)
LEFT JOIN csm_rep ON csm_id = rep_id
WHERE DATE '2026-12-31' BETWEEN start_date AND end_date
GROUP BY csm_id, region
