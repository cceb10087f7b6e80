-- uses: alert_episodes
SELECT flag, count(*) AS alerts, count(first_action_on) AS with_outreach,
    avg(first_action_on - opened_on) AS mean_days_to_outreach,
    100 * avg((outcome = 'Activated')::INT) FILTER (outcome <> 'Open' AND actions > 0) AS recovered_with_outreach_pct,
    100 * avg((outcome = 'Activated')::INT) FILTER (outcome <> 'Open' AND actions = 0) AS recovered_without_pct,
    coalesce(sum(annual_commit_dollars) FILTER (outcome = 'Absent' AND actions = 0), 0) AS lost_unattended_arr
FROM alert_episodes
GROUP BY flag
