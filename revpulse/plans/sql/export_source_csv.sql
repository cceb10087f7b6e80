WITH cells AS (
    SELECT 'csm_rep' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM csm_rep)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'contracts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM contracts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'daily_usage_logs', * FROM (SELECT COLUMNS(* EXCLUDE (reported_at))::VARCHAR FROM daily_usage_logs)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'account_health', * FROM (SELECT COLUMNS(*)::VARCHAR FROM account_health)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), exported AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('csm_rep', 'accounts', 'contracts', 'daily_usage_logs', 'account_health')
        AND column_name <> 'reported_at'
)
SELECT e.table_name, e.column_name, count(c.column_name) AS row_count,
    row_count - count(nullif(cell, '')) AS null_count, count(DISTINCT nullif(cell, '')) AS distinct_count,
    coalesce(sum(CASE WHEN e.column_name LIKE '%date' THEN cell::DATE - DATE '1970-01-01'
                      WHEN regexp_matches(e.column_name, 'credits|dollars') THEN cell::DOUBLE
                      ELSE length(cell) END), 0) AS total
FROM exported e
LEFT JOIN cells c ON c.table_name = e.table_name AND c.column_name = e.column_name
GROUP BY e.table_name, e.column_name
