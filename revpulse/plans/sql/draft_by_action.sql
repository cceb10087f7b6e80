SELECT action_id, q.account_id, coalesce(company_name, '') AS account,
    CASE WHEN action_label LIKE '%Email%' THEN 'email' WHEN action_label LIKE '%Discount%' THEN 'discount'
         ELSE 'playbook' END AS template,
    'Urgent: Intervention Required for ' || account AS subject,
    E'Hi Team,\n\n' || CASE template
        WHEN 'email' THEN 'The meters of ' || account || ' show an adoption anomaly in the last 48 hours. '
            || 'Please contact the primary admin today and find out what changed.'
        WHEN 'discount' THEN account || ' qualifies for a 15% expansion discount for the next renewal. '
            || 'Please raise it in your next conversation with the customer.'
        ELSE 'The ''Stalled Adoption'' playbook is now running for ' || account || '. '
            || 'Its first step is a health check call; please book it with the customer.'
    END AS body
FROM agent_actions q
LEFT JOIN accounts a ON a.account_id = q.account_id
