-- uses: dq_rogue_usage, valid_rates
WITH terms AS (
    FROM contracts WHERE start_date <= end_date
), placed AS (
    SELECT u.*,
        (SELECT first(contract_id ORDER BY end_date DESC, annual_commit_dollars DESC NULLS LAST, contract_id)
         FROM terms t WHERE t.account_id = u.account_id AND t.end_date < u.usage_date) AS earlier,
        (SELECT first(contract_id ORDER BY start_date, annual_commit_dollars DESC NULLS LAST, contract_id)
         FROM terms t WHERE t.account_id = u.account_id AND t.start_date > u.usage_date) AS later
    FROM (SELECT DISTINCT * FROM dq_rogue_usage WHERE usage_date IS NOT NULL) u
), attributed AS (
    SELECT p.account_id, usage_date, compute_credits_consumed AS credits, t.contract_id,
        CASE WHEN earlier IS NULL THEN 'trial' WHEN later IS NULL THEN 'lapsed' ELSE 'gap' END AS kind,
        greatest(usage_date, t.start_date) AS priced_on
    FROM placed p
    LEFT JOIN terms t ON t.contract_id = coalesce(earlier, later)
)
SELECT account_id, min(usage_date) AS first_date, max(usage_date) AS last_date, kind, a.contract_id,
    count(*) AS logs, coalesce(sum(a.credits), 0) AS credits,
    coalesce(sum(a.credits) FILTER (cents_per_credit IS NULL), 0) AS unpriced_credits,
    coalesce(sum(a.credits * cents_per_credit / 100), 0) AS unbilled_dollars
FROM attributed a
ASOF LEFT JOIN valid_rates r ON r.contract_id = a.contract_id AND a.priced_on >= r.valid_from
GROUP BY account_id, kind, a.contract_id
