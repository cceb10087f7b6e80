-- uses: merge_contract_changes
WITH on_time AS (
    FROM daily_usage_logs WHERE reported_at < TIMESTAMP '2027-01-01'
), at_close AS (
    WITH daily_usage_logs AS (FROM on_time) FROM {{account_health_scorecard}}
), afresh AS (
    WITH contracts AS (FROM merge_contract_changes) FROM {{account_health_scorecard}}
)
SELECT afresh.* EXCLUDE (company_name, csm_id, name, region),
    at_close.total_contracted_arr AS previous_contracted_arr, at_close.activated_arr AS previous_activated_arr
FROM afresh
JOIN at_close ON at_close.account_id = afresh.account_id
