-- uses: year_end_snapshot, detect_spike_drop
WITH flagged AS (
    SELECT account_id, company_name AS account_name, annual_commit_dollars,
        if(activation_status = 'Onboarding', NULL, prorated_90d) AS prorated_90d, credits AS consumption_90d,
        if(activation_status = 'Onboarding', NULL, consumption_pct) AS consumption_pct, activation_status,
        if(activation_status = 'Unactivated', 0, coalesce(annual_commit_dollars, 0)) AS activated_arr,
        CASE WHEN activation_status = 'Onboarding' THEN 'New Customer Grace Period'
             WHEN credits = 0 THEN 'Shelfware'
             WHEN account_id IN (SELECT account_id FROM detect_spike_drop) THEN 'Spike & Drop'
             WHEN start_date > DATE '2026-01-01' AND EXISTS (
                 FROM contracts c
                 WHERE c.account_id = s.account_id AND c.annual_commit_dollars < s.annual_commit_dollars
                     AND s.start_date - 1 BETWEEN c.start_date AND c.end_date
             ) THEN 'Mid-Year Expansion'
             WHEN activation_status = 'Activated' THEN 'Baseline / Healthy'
             ELSE 'Stalled Adoption' END AS edge_case_flag
    FROM year_end_snapshot s
    UNION ALL
    SELECT account_id, concat('Unknown (', account_id, ')'), NULL, NULL, coalesce(sum(compute_credits_consumed), 0),
        NULL, 'Quarantined', 0, 'Orphaned Usage'
    FROM daily_usage_logs
    ANTI JOIN accounts USING (account_id)
    WHERE date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'
    GROUP BY account_id
)
SELECT * EXCLUDE (share),
    CASE edge_case_flag
        WHEN 'Orphaned Usage' THEN format('{:,.2f}', consumption_90d)
            || ' credits were metered under an id that is no account, so they count nowhere.'
        WHEN 'New Customer Grace Period'
            THEN 'The contract is too new to be held to the usage gate, so its revenue counts in full.'
        WHEN 'Shelfware' THEN 'No credits were consumed in the window, so none of the revenue is activated.'
        WHEN 'Spike & Drop'
            THEN 'Use was strong in the previous window and has since fallen to ' || share || ' of the allowance.'
        WHEN 'Mid-Year Expansion'
            THEN 'A larger contract took over during the year; use stands at ' || share || ' of its allowance.'
        WHEN 'Baseline / Healthy'
            THEN 'Use stands at ' || share || ' of the allowance, which activates the whole commit.'
        ELSE 'Use stands at ' || share || ' of the allowance, too little to activate the commit.'
    END AS business_logic_explanation
FROM (SELECT *, trunc(consumption_pct)::BIGINT || '%' AS share FROM flagged)
