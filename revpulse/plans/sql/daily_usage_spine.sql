-- uses: account_days
SELECT s.account_id, s.date, if(d.date = s.date, logs, 0) AS logs, if(d.date = s.date, credits, 0) AS credits,
    (s.date - d.date)::INT AS days_since_log
FROM (SELECT account_id, DATE '2026-01-01' + unnest(range(365))::INT AS date FROM accounts) s
ASOF LEFT JOIN account_days d ON d.account_id = s.account_id AND d.date <= s.date
