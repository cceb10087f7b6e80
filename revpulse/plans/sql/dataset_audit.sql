-- uses: audit_never_used, audit_orphan_ids
SELECT accounts, never_used_accounts, if(accounts > 0, 100 * never_used_accounts / accounts, 0) AS never_used_pct,
    unmapped_ids, multi_contract_accounts,
    never_used_accounts > 0 AS shelfware_found, multi_contract_accounts > 0 AS expansions_found
FROM (
    SELECT (SELECT count(*) FROM accounts) AS accounts,
        (SELECT count(*) FROM audit_never_used) AS never_used_accounts,
        (SELECT count(*) FROM audit_orphan_ids) AS unmapped_ids,
        (SELECT count(account_id) FROM (SELECT account_id FROM contracts GROUP BY 1 HAVING count(*) > 1))
            AS multi_contract_accounts
)
