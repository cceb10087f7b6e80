-- uses: quarter_snapshots
WITH figures AS (
    SELECT anchor_date,
        [coalesce(sum(dollars), 0),
         coalesce(sum(dollars) FILTER (activation_status <> 'Unactivated'), 0),
         coalesce(sum(dollars) FILTER (activation_status = 'Unactivated'), 0)]::DOUBLE[] AS raw
    FROM year_quarter_ends
    LEFT JOIN quarter_snapshots USING (anchor_date)
    GROUP BY anchor_date
), shown AS (
    SELECT *, lag(raw[2]) OVER (ORDER BY anchor_date) AS previous,
        [if(x >= 1e6, printf('$%.2fM', x / 1e6), printf('$%.0fK', x / 1e3)) FOR x IN raw] AS text
    FROM figures
)
SELECT 'Q' || quarter(anchor_date) || ' 2026' AS quarter,
    raw[1] AS total_raw, raw[2] AS activated_raw, raw[3] AS risk_raw,
    if(previous > 0, (raw[2] - previous) / previous * 100, 0) AS growth_raw,
    text[1] AS total_arr, text[2] AS activated_arr, text[3] AS risk_arr, printf('%+.1f%%', growth_raw) AS growth
FROM shown
