-- uses: executive_scorecard
SELECT account_id, coalesce(account_name, '') AS account,
    CASE edge_case_flag
        WHEN 'Shelfware' THEN 'Auto-creating Salesforce Ticket for CSM.'
        WHEN 'Spike & Drop' THEN 'Flagging account for Technical Account Manager (TAM) review.'
        ELSE 'Routing to General CSM Queue.'
    END AS action,
    CASE edge_case_flag
        WHEN 'Shelfware' THEN concat(
            'Subject: URGENT - Zero Usage Detected for ', account, E'\nContext: ', account,
            ' has a contracted ARR of ', coalesce(format('${:,.2f}', annual_commit_dollars), 'N/A'),
            E' but has consumed 0 credits over the last 90 days.\nPlaybook: Please initiate the Executive ',
            'Deployment Audit workflow immediately. Click here to view the health scorecard.')
        WHEN 'Spike & Drop' THEN concat(
            'Subject: Adoption Stalled - ', account, E'\nContext: ', account,
            ' showed initial usage but has stalled out at ', trunc(consumption_pct)::BIGINT,
            E'% of their 90-day commit.\nPlaybook: TAM to review migration logs to ensure no technical ',
            'blockers. CSM to schedule an adoption check-in.')
        ELSE concat(
            'Subject: Account Health Warning - ', account, E'\nContext: System flagged ', account,
            ' for ', edge_case_flag, '.')
    END AS draft
FROM executive_scorecard
WHERE activation_status = 'Unactivated'
