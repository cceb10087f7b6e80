-- uses: island_members
SELECT c.contract_id, c.account_id, c.start_date, c.annual_commit_dollars, base.contract_id AS base_contract_id,
    greatest(least(c.end_date, c.reach) - c.start_date + 1, 0)::INT AS overlap_days,
    if(base.annual_commit_dollars > 0, c.annual_commit_dollars / base.annual_commit_dollars, NULL) AS commit_ratio
FROM island_members c
JOIN island_members base ON base.account_id = c.account_id AND base.island_id = c.island_id
WHERE base.opens AND NOT c.opens
