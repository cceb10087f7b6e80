-- uses: year_end_snapshot
WITH scenarios AS (
    SELECT *, unnest([0, 45, 90]) AS grace_days
    FROM (SELECT *, unnest(range(10, 101, 10))::INT AS gate_pct FROM (SELECT unnest([30, 60, 90, 180]) AS window_days))
), measured AS (
    SELECT s.*,
        (SELECT coalesce(sum(d.credits), 0) FROM account_days d
         WHERE d.account_id = s.account_id AND s.anchor_date - d.date BETWEEN 0 AND s.window_days - 1) AS used
    FROM (SELECT *, unnest([30, 60, 90, 180]) AS window_days FROM year_end_snapshot) s
), assessed AS (
    SELECT window_days, gate_pct, grace_days, dollars,
        coalesce(anchor_date - start_date < grace_days OR (
            included_monthly_compute_credits > 0
            AND used * 3000 >= included_monthly_compute_credits * window_days * gate_pct
        ), false) AS passes
    FROM scenarios
    LEFT JOIN measured USING (window_days)
)
SELECT window_days, gate_pct, grace_days, count(*) FILTER (passes) AS activated_accounts,
    coalesce(sum(dollars) FILTER (passes), 0)::DOUBLE AS activated_arr,
    coalesce(sum(dollars) FILTER (NOT passes), 0)::DOUBLE AS risk_arr
FROM assessed
GROUP BY window_days, gate_pct, grace_days
