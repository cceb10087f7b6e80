-- uses: year_end_snapshot, year_end_ratings
SELECT csm_id, name, region, count(*) AS accounts,
    count(*) FILTER ((health_color IN ('Green', 'Yellow', 'Red')) IS NOT TRUE) AS unrated,
    count(*) FILTER (health_color = 'Green' AND activation_status = 'Unactivated') AS too_rosy,
    count(*) FILTER (health_color = 'Red' AND activation_status = 'Activated') AS too_gloomy,
    sum(if(health_color = 'Green' AND activation_status = 'Unactivated', dollars, 0))::DOUBLE AS hidden_risk_arr
FROM year_end_snapshot
LEFT JOIN (FROM year_end_ratings WHERE rated_on >= DATE '2026-12-04') USING (account_id)
WHERE activation_status <> 'Onboarding'
GROUP BY csm_id, name, region
