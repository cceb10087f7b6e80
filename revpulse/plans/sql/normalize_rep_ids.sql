SELECT account_id, rep_id, replace(rep_id, '_', '-') AS normalized_rep_id,
    CASE WHEN csm_id = rep_id THEN 'exact' WHEN csm_id IS NOT NULL THEN 'normalized' ELSE 'none' END AS match_kind,
    csm_id, name, region, segment
FROM accounts
LEFT JOIN csm_rep ON replace(csm_id, '_', '-') = replace(rep_id, '_', '-')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY csm_id <> rep_id, csm_id) = 1
