-- uses: year_end_snapshot
SELECT s.account_id, rep_id, max(c.end_date) AS last_end_date,
    (last_end_date - DATE '2026-12-31')::INT AS days_left, activation_status,
    coalesce(sum(c.annual_commit_dollars) FILTER (anchor_date BETWEEN c.start_date AND c.end_date), 0) AS expiring_arr,
    if(activation_status = 'Unactivated', expiring_arr, 0) AS risk_arr
FROM year_end_snapshot s
JOIN contracts c ON c.account_id = s.account_id AND c.start_date <= c.end_date
GROUP BY s.account_id, rep_id, activation_status
HAVING days_left <= 90
