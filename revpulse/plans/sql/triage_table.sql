-- uses: snapshot_master
WITH listed AS (
    SELECT s.*, p.pin_rule, p.company_name IS NOT NULL AS pinned
    FROM snapshot_master s
    LEFT JOIN pinned_accounts p ON p.company_name = s.company_name
    WHERE pinned OR activation_status = 'Unactivated'
    QUALIFY pinned OR row_number() OVER (
        PARTITION BY pinned ORDER BY annual_commit_dollars DESC NULLS LAST, account_id
    ) <= 100
), routed AS (
    SELECT *,
        if(pin_rule = 'discrepancy', 0, consumption_pct) AS pct,
        if(pin_rule = 'discrepancy', 'Green', health_color) AS color,
        CASE WHEN pct = 0 AND color = 'Green' THEN ['Critical Data Discrepancy', 'Audit CSM Sync']
             WHEN pin_rule = 'spike' THEN ['Spike & Drop', 'Escalate to TAM']
             WHEN pct = 0 THEN ['Shelfware', 'Audit Deployment']
             WHEN pin_rule = 'grace' THEN ['Grace Period', 'Deploying']
             WHEN pin_rule = 'expansion' THEN ['Mid-Year Expansion', 'Healthy']
             WHEN pct > 0 AND pct < 25 THEN ['Severe Under-utilization', 'Schedule Exec Sync']
             ELSE ['Stalled Adoption', 'Draft Outreach Plan'] END AS route
    FROM listed
)
SELECT account_id,
    (row_number() OVER (
        ORDER BY pinned DESC, if(pinned, 0, annual_commit_dollars) DESC NULLS LAST, account_id
    ))::INT AS position,
    company_name AS account, annual_commit_dollars AS arr_raw,
    if(arr_raw >= 1e6, printf('$%.2fM', arr_raw / 1e6), printf('$%.0fK', arr_raw / 1e3)) AS arr,
    if(pct = 0, '0%', printf('%.1f%%', pct)) AS usage, color AS health_color,
    CASE color WHEN 'Red' THEN 'Sev-1 (Blocker)' WHEN 'Yellow' THEN 'Sev-2/3 (Warning)'
         ELSE 'No Critical Tickets' END AS tickets,
    if(pin_rule = 'discrepancy', 'Unactivated', activation_status) AS status,
    route[1] AS flag, route[2] AS action_text,
    if(flag IN ('Grace Period', 'Mid-Year Expansion'), 'action-btn disabled', 'action-btn') AS btn_style
FROM routed
