WITH RECURSIVE valid AS (
    FROM contracts WHERE account_id IS NOT NULL AND start_date < end_date
), linked AS (
    SELECT c.*, p.contract_id AS previous_contract_id
    FROM valid c
    LEFT JOIN valid p
        ON p.account_id = c.account_id AND p.start_date < c.start_date AND abs(c.start_date - 1 - p.end_date) <= 30
    QUALIFY row_number() OVER (
        PARTITION BY c.contract_id ORDER BY abs(c.start_date - 1 - p.end_date), p.contract_id
    ) = 1
), traced AS (
    SELECT contract_id, contract_id AS root_contract_id, annual_commit_dollars AS root_commit, 0 AS renewals
    FROM linked WHERE previous_contract_id IS NULL
    UNION ALL
    SELECT l.contract_id, root_contract_id, root_commit, renewals + 1
    FROM traced t JOIN linked l ON l.previous_contract_id = t.contract_id
)
SELECT contract_id, account_id, previous_contract_id, root_contract_id, renewals,
    if(root_commit > 0, annual_commit_dollars / root_commit, NULL) AS growth_ratio
FROM linked
JOIN traced USING (contract_id)
