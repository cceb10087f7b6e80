WITH ranked AS (
    SELECT *, (DATE '2026-12-31' BETWEEN start_date AND end_date) IS TRUE AS live,
        row_number() OVER (PARTITION BY account_id, live ORDER BY annual_commit_dollars DESC NULLS LAST) AS place
    FROM contracts
    WHERE account_id IS NOT NULL
)
SELECT account_id, count(*) AS contracts, count(*) FILTER (live) AS live_contracts,
    coalesce(sum(annual_commit_dollars) FILTER (live), 0) AS live_commit,
    round(coalesce(sum(annual_commit_dollars) FILTER (live AND place > 1), 0), 2) AS unshown_commit
FROM ranked
GROUP BY account_id
HAVING count(*) > 1
