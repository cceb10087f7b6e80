-- uses: month_end_periods, account_days
WITH totals AS (
    SELECT anchor_date, account_id,
        (SELECT coalesce(sum(total_commit_dollars), 0)::DECIMAL(38, 3) FROM month_end_periods p
         WHERE p.account_id = a.account_id AND p.anchor_date = a.anchor_date) AS dollars,
        (SELECT coalesce(sum(credit_days), 0) * 12 / 365 FROM month_end_periods p
         WHERE p.account_id = a.account_id AND p.anchor_date = a.anchor_date) AS included,
        (SELECT coalesce(sum(credits), 0) FROM account_days d
         WHERE d.account_id = a.account_id AND a.anchor_date - d.date BETWEEN 0 AND 89) AS used
    FROM (SELECT account_id, last_day(make_date(2026, unnest(range(1, 13)), 1)) AS anchor_date FROM accounts) a
)
SELECT anchor_date, account_id, round(dollars, 2)::DOUBLE AS total_contracted_arr,
    round(included, 2) AS prorated_included_credits_90d, round(used, 2) AS credits_consumed_90d,
    if(included > 0 AND 2 * used >= included, total_contracted_arr, 0) AS activated_arr
FROM totals
