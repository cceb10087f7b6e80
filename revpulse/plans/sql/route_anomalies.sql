-- uses: snapshot_master
SELECT account_id, company_name, annual_commit_dollars, consumption_pct, health_color,
    CASE health_color WHEN 'Red' THEN 'Sev-1 (Blocker)' WHEN 'Yellow' THEN 'Sev-2/3 (Warning)'
         ELSE 'No Critical Tickets' END AS tickets,
    route[1] AS flag, route[2] AS action_text
FROM (
    SELECT *,
        CASE WHEN consumption_pct = 0 AND health_color = 'Green' THEN ['Critical Data Discrepancy', 'Audit CSM Sync']
             WHEN consumption_pct = 0 THEN ['Shelfware', 'Audit Deployment']
             WHEN consumption_pct > 0 AND consumption_pct < 25 THEN ['Severe Under-utilization', 'Schedule Exec Sync']
             ELSE ['Stalled Adoption', 'Draft Outreach Plan'] END AS route
    FROM snapshot_master
    WHERE activation_status = 'Unactivated'
)
