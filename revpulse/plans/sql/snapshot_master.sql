-- uses: year_end_snapshot, year_end_ratings
SELECT account_id, company_name, industry, rep_id, csm_id, name, region, segment,
    contract_id, start_date, end_date, annual_commit_dollars, included_monthly_compute_credits,
    credits AS compute_credits_consumed, coalesce(health_color, 'Unknown') AS health_color,
    coalesce(csm_reported_credits, 0) AS csm_reported_credits, prorated_90d, consumption_pct, activation_status
FROM year_end_snapshot
LEFT JOIN year_end_ratings USING (account_id)
