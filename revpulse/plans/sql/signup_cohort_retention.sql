-- uses: quarter_snapshots
WITH members AS (
    SELECT account_id, date_trunc('quarter', min(start_date))::DATE AS cohort
    FROM contracts SEMI JOIN accounts USING (account_id)
    GROUP BY account_id
)
SELECT cohort, q.anchor_date, date_diff('quarter', cohort, q.anchor_date)::INT AS quarters_since,
    count(*) AS signed_accounts, count(s.account_id) AS live_accounts,
    count(*) FILTER (activation_status <> 'Unactivated') AS activated_accounts,
    count(*) FILTER (activation_status = 'Onboarding') AS onboarding_accounts,
    100 * live_accounts / signed_accounts AS retained_pct,
    sum(if(activation_status <> 'Unactivated', dollars, 0))::DOUBLE AS activated_arr
FROM members m
JOIN year_quarter_ends q ON q.anchor_date >= cohort
LEFT JOIN quarter_snapshots s ON s.account_id = m.account_id AND s.anchor_date = q.anchor_date
GROUP BY cohort, q.anchor_date
