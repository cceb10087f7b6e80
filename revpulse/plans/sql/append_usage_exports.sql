-- uses: csv_records
SELECT fields[1] AS log_id, fields[2] AS account_id, try_cast(fields[3] AS DATE) AS date,
    try_cast(fields[4] AS DOUBLE) AS compute_credits_consumed, file_name, line_no
FROM csv_records
WHERE dataset = 'daily_usage_logs' AND outcome = 'loaded' AND fields[1] NOT IN (SELECT log_id FROM daily_usage_logs)
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
