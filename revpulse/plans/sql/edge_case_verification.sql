-- uses: detect_month1_burn, audit_never_used, detect_overage, detect_expansion
-- uses: dq_orphaned_usage, detect_post_contract
SELECT (SELECT count(*) FROM detect_month1_burn) AS spike_accounts,
    (SELECT if(sum(year_credits) > 0, sum(month1_credits) / sum(year_credits), NULL) FROM detect_month1_burn)
        AS month1_share,
    (SELECT count(*) FROM audit_never_used) AS shelfware_accounts,
    (SELECT avg(annual_commit_dollars) FROM contracts SEMI JOIN audit_never_used USING (account_id))
        AS avg_shelfware_commit,
    (SELECT count(*) FROM detect_overage) AS overage_accounts,
    (SELECT min(min_ratio) FROM detect_overage) AS min_overage_ratio,
    (SELECT max(max_ratio) FROM detect_overage) AS max_overage_ratio,
    (SELECT count(DISTINCT account_id) FROM detect_expansion) AS expansion_accounts,
    (SELECT count(*) FROM dq_orphaned_usage) AS orphan_logs,
    (SELECT count(*) FROM detect_post_contract) AS post_contract_logs
