-- uses: account_days, rated_days
SELECT d.account_id, coalesce(r.health_color, 'Unknown') AS health_color, sum(logs)::BIGINT AS logs,
    sum(credits) AS credits, max(d.date - r.date)::INT AS max_rating_age_days
FROM (FROM account_days SEMI JOIN accounts USING (account_id)) d
ASOF LEFT JOIN rated_days r ON r.account_id = d.account_id AND r.date <= d.date
GROUP BY 1, 2
