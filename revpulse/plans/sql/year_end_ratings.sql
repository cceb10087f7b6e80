-- Each account id's newest rating by the last day of the year.
SELECT account_id, date AS rated_on, coalesce(health_color, 'Unknown') AS health_color,
    coalesce(compute_credits_consumed, 0) AS csm_reported_credits
FROM account_health h
WHERE account_id IS NOT NULL AND date <= DATE '2026-12-31'
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY date DESC, h.health_color NULLS LAST, compute_credits_consumed NULLS LAST
) = 1
