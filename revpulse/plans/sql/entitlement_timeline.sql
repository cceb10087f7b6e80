WITH valid AS (
    FROM contracts WHERE account_id IS NOT NULL AND start_date <= end_date
), stretches AS (
    SELECT account_id, cut AS valid_from, lead(cut) OVER (PARTITION BY account_id ORDER BY cut) - 1 AS valid_to
    FROM (SELECT account_id, start_date AS cut FROM valid UNION SELECT account_id, end_date + 1 FROM valid)
)
SELECT s.account_id, valid_from, valid_to, count(*) AS live_contracts,
    round(coalesce(sum(annual_commit_dollars::DECIMAL(38, 6)), 0), 2)::DOUBLE AS arr,
    coalesce(sum(included_monthly_compute_credits), 0)::BIGINT AS monthly_credits
FROM stretches s
JOIN valid c ON c.account_id = s.account_id AND valid_from BETWEEN start_date AND end_date
GROUP BY s.account_id, valid_from, valid_to
