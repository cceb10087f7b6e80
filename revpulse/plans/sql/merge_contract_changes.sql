WITH winners AS (
    FROM contract_changes
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, 'kept' AS outcome, NULL::BIGINT AS last_change_id FROM contracts ANTI JOIN winners USING (contract_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type),
    if(contract_id IN (SELECT contract_id FROM contracts), 'updated', 'inserted'), change_id
FROM winners
WHERE change_type <> 'delete'
