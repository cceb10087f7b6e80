-- uses: account_health_scorecard
WITH books AS (
    SELECT r.csm_id, r.name, r.region, count(s.account_id) AS accounts,
        round(coalesce(sum(s.total_contracted_arr), 0), 2) AS contracted_arr,
        round(coalesce(sum(s.activated_arr), 0), 2) AS activated_arr
    FROM csm_rep r
    LEFT JOIN account_health_scorecard s ON s.csm_id = r.csm_id
    GROUP BY r.csm_id, r.name, r.region
)
SELECT *, if(contracted_arr > 0, 100 * activated_arr / contracted_arr, 0) AS activation_pct,
    (rank() OVER (PARTITION BY region ORDER BY activated_arr DESC))::INT AS region_rank
FROM books
