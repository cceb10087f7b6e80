-- Each account's largest live contract, usage, rating and status two weeks after the year's close.
-- uses: account_days, rated_days
SELECT c.account_id, contract_id, annual_commit_dollars,
    (SELECT coalesce(sum(credits), 0) FROM account_days d
     WHERE d.account_id = c.account_id AND DATE '2027-01-14' - d.date BETWEEN 0 AND 89) AS credits,
    (SELECT coalesce(arg_max(health_color, date), 'Unknown') FROM rated_days r
     WHERE r.account_id = c.account_id AND r.date <= DATE '2027-01-14') AS health_color,
    start_date > DATE '2027-01-14' - 45 AS young,
    if(included_monthly_compute_credits > 0, 1.5 * included_monthly_compute_credits, NULL) AS gate
FROM contracts c
SEMI JOIN accounts a ON a.account_id = c.account_id
WHERE DATE '2027-01-14' BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY c.account_id ORDER BY annual_commit_dollars DESC NULLS LAST, contract_id) = 1
