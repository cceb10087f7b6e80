-- uses: account_days
SELECT account_id, window_end, sum(logs)::BIGINT AS logs, sum(credits) AS credits
FROM (SELECT *, date + unnest(range(30))::INT AS window_end FROM account_days)
GROUP BY account_id, window_end
