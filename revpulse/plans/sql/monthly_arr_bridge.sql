WITH revenue AS (
    SELECT month_end,
        sum(coalesce(annual_commit_dollars, 0))
            FILTER (date_trunc('month', month_end)::DATE - 1 BETWEEN start_date AND end_date) AS opening,
        sum(coalesce(annual_commit_dollars, 0)) FILTER (month_end BETWEEN start_date AND end_date) AS closing
    FROM (
        SELECT *, last_day(make_date(2026, unnest(range(1, 13)), 1)) AS month_end
        FROM contracts SEMI JOIN accounts USING (account_id)
    )
    GROUP BY month_end, account_id
)
SELECT month_end, coalesce(sum(opening), 0) AS opening_arr,
    coalesce(sum(closing) FILTER (opening IS NULL), 0) AS new_arr,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS expansion_arr,
    coalesce(sum(closing - opening) FILTER (closing < opening), 0) AS reduction_arr,
    coalesce(-sum(opening) FILTER (closing IS NULL), 0) AS churned_arr, coalesce(sum(closing), 0) AS closing_arr
FROM (SELECT last_day(make_date(2026, unnest(range(1, 13)), 1)) AS month_end)
LEFT JOIN revenue USING (month_end)
GROUP BY month_end
