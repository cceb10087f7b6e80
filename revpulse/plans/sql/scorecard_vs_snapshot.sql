-- uses: account_health_scorecard, year_end_snapshot
SELECT s.account_id, total_contracted_arr AS scorecard_arr, activated_arr AS scorecard_activated_arr,
    coalesce(round(dollars, 2), 0)::DOUBLE AS snapshot_arr,
    if(activation_status <> 'Unactivated', snapshot_arr, 0) AS snapshot_activated_arr,
    CASE WHEN abs(scorecard_arr - snapshot_arr) + abs(scorecard_activated_arr - snapshot_activated_arr) < 0.005
             THEN 'same'
         WHEN activation_status IS NULL THEN 'no_live_contract'
         WHEN abs(scorecard_arr - snapshot_arr) >= 0.005 THEN 'contract_total'
         WHEN activation_status = 'Onboarding' THEN 'grace_period'
         ELSE 'proration' END AS reason
FROM account_health_scorecard s
LEFT JOIN year_end_snapshot USING (account_id)
