-- uses: island_members
SELECT account_id, island_id, min(start_date) AS effective_start_date, max(end_date) AS effective_end_date,
    coalesce(sum(annual_commit_dollars), 0) AS total_commit_dollars,
    coalesce(sum(included_monthly_compute_credits), 0)::BIGINT AS total_monthly_credits,
    count(*) AS contracts_in_island
FROM island_members
GROUP BY account_id, island_id
