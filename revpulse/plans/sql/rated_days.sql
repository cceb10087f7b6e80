-- One color per account id and rated day.
SELECT account_id, date, coalesce(min(health_color), 'Unknown') AS health_color
FROM account_health
WHERE account_id IS NOT NULL AND date IS NOT NULL
GROUP BY account_id, date
