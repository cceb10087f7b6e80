-- Each island's share of the 90 days that end with each month of the year.
-- uses: merge_contract_islands, year_days
SELECT m.date AS anchor_date, account_id, island_id,
    (least(effective_end_date, m.date) - greatest(effective_start_date, m.date - 89) + 1)::INT AS active_days,
    total_commit_dollars, total_monthly_credits * active_days AS credit_days
FROM merge_contract_islands
JOIN (FROM year_days WHERE date = last_day(date)) m
    ON effective_start_date <= m.date AND effective_end_date >= m.date - 89
