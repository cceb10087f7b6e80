-- uses: snapshot_master
SELECT activation_status,
    count(*) FILTER (health_color = 'Green') AS green, count(*) FILTER (health_color = 'Yellow') AS yellow,
    count(*) FILTER (health_color = 'Red') AS red, count(*) FILTER (health_color = 'Unknown') AS unknown,
    count(*) FILTER (health_color NOT IN ('Green', 'Yellow', 'Red', 'Unknown')) AS other, count(account_id) AS accounts
FROM (SELECT unnest(['Activated', 'Onboarding', 'Unactivated']) AS activation_status)
LEFT JOIN snapshot_master USING (activation_status)
GROUP BY activation_status
