-- uses: account_days
WITH valid AS (
    SELECT *, coalesce(included_monthly_compute_credits, 0) * 12 * (end_date - start_date + 1) / 365 AS included_credits
    FROM contracts
    WHERE account_id IS NOT NULL AND start_date <= end_date
), charged AS (
    SELECT contract_id, date, logs, credits
    FROM account_days d
    JOIN valid c ON c.account_id = d.account_id AND date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY d.account_id, date ORDER BY annual_commit_dollars DESC NULLS LAST, contract_id
    ) = 1
)
SELECT contract_id, account_id, coalesce(sum(logs), 0)::BIGINT AS logs, coalesce(sum(credits), 0) AS used_credits,
    included_credits, min(date) FILTER (included_credits > 0 AND burned >= included_credits) AS exhausted_on
FROM valid
LEFT JOIN (SELECT *, sum(credits) OVER (PARTITION BY contract_id ORDER BY date) AS burned FROM charged)
    USING (contract_id)
GROUP BY contract_id, account_id, included_credits
