-- uses: year_end_snapshot
WITH choices AS (
    SELECT region, unnest(['All', 'Enterprise', 'Mid-Market', 'Commercial']) AS segment
    FROM (SELECT unnest(['All', 'AMER', 'EMEA', 'APAC', 'LATAM']) AS region)
), figures AS (
    SELECT c.region, c.segment, count(account_id) AS members,
        count(*) FILTER (activation_status = 'Unactivated') AS anomalies,
        [coalesce(sum(dollars), 0),
         coalesce(sum(dollars) FILTER (activation_status <> 'Unactivated'), 0),
         coalesce(sum(dollars) FILTER (activation_status = 'Unactivated'), 0)]::DOUBLE[] AS raw
    FROM choices c
    LEFT JOIN year_end_snapshot s ON c.region IN ('All', s.region) AND c.segment IN ('All', s.segment)
    GROUP BY c.region, c.segment
), shown AS (
    SELECT *, [CASE WHEN members = 0 THEN '$0' WHEN x >= 1e6 THEN printf('$%.2fM', x / 1e6)
                    ELSE printf('$%.0fK', x / 1e3) END FOR x IN raw] AS text
    FROM figures
)
SELECT region, segment, raw[1] AS total_raw, raw[2] AS activated_raw, raw[3] AS risk_raw,
    text[1] AS total_arr, text[2] AS activated_arr, text[3] AS risk_arr, anomalies || ' Accounts' AS anomaly_count
FROM shown
