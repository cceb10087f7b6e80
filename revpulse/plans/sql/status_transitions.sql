-- uses: quarter_snapshots
WITH numbered AS (SELECT *, quarter(anchor_date) AS n FROM quarter_snapshots WHERE year(anchor_date) = 2026)
SELECT last_day(make_date(2026, 3 * coalesce(later.n, earlier.n + 1), 1)) AS anchor_date,
    coalesce(earlier.activation_status, 'Absent') AS from_status,
    coalesce(later.activation_status, 'Absent') AS to_status, count(*) AS accounts,
    coalesce(sum(earlier.dollars), 0)::DOUBLE AS arr_before, coalesce(sum(later.dollars), 0)::DOUBLE AS arr_after
FROM (FROM numbered WHERE n < 4) earlier
FULL JOIN (FROM numbered WHERE n > 1) later ON later.account_id = earlier.account_id AND later.n = earlier.n + 1
GROUP BY 1, 2, 3
