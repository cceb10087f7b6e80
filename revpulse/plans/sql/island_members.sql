-- Every dated contract with the latest end before it and the number of its island.
WITH ordered AS (
    SELECT *, max(end_date) OVER (
        PARTITION BY account_id ORDER BY start_date, end_date, contract_id
        ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) AS reach
    FROM contracts
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY start_date, end_date, contract_id) AS island_id
FROM (SELECT *, coalesce(start_date > reach, true) AS opens FROM ordered)
