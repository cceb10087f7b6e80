-- uses: valid_rates
WITH used AS (
    SELECT u.account_id, date_trunc('month', date)::DATE AS month_start,
        round(sum(compute_credits_consumed::DECIMAL(28, 8)), 2) AS used
    FROM (SELECT DISTINCT * FROM daily_usage_logs SEMI JOIN accounts USING (account_id)) u
    SEMI JOIN contracts c ON c.account_id = u.account_id AND u.date BETWEEN c.start_date AND c.end_date
    GROUP BY ALL
), covered_days AS (
    SELECT u.*, c.contract_id, c.annual_commit_dollars, coalesce(c.included_monthly_compute_credits, 0) AS credits
    FROM (SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS date FROM used) u
    JOIN contracts c ON c.account_id = u.account_id AND u.date BETWEEN c.start_date AND c.end_date
), lines AS (
    SELECT *, round(sum(credits * 100) OVER month / day(last_day(month_start)))::BIGINT * 0.01 AS included
    FROM covered_days
    WINDOW month AS (PARTITION BY account_id, month_start)
    QUALIFY row_number() OVER (month ORDER BY date DESC, annual_commit_dollars DESC NULLS LAST, contract_id) = 1
)
SELECT account_id, month_start, used::DOUBLE AS used_credits, included::DOUBLE AS included_credits,
    (used - included)::DOUBLE AS overage_credits, l.contract_id, cents_per_credit,
    round((used - included) * cents_per_credit)::BIGINT AS amount_cents
FROM lines l
ASOF LEFT JOIN valid_rates r ON r.contract_id = l.contract_id AND l.date >= r.valid_from
WHERE used > 0 AND used > included
