-- uses: csv_records
WITH outcomes AS (
    SELECT dataset, file_name, count(*) FILTER (outcome = 'loaded') AS loaded,
        count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'bad_value') AS bad_value,
        count(*) FILTER (outcome = 'no_key') AS no_key
    FROM (
        SELECT DISTINCT dataset, file_name FROM csv_lines
        WHERE dataset IN ('csm_rep', 'accounts', 'contracts', 'daily_usage_logs', 'account_health')
    )
    LEFT JOIN csv_records USING (dataset, file_name)
    GROUP BY dataset, file_name
), controls AS (
    SELECT dataset, file_name, count(*) - count(field) AS null_fields,
        sum(length(field)) FILTER (kind = 't') AS text_chars,
        sum(try_cast(field AS DOUBLE)) FILTER (kind = 'f') AS amount,
        max(try_cast(field AS DATE)) FILTER (kind = 'd') AS last_date
    FROM (SELECT *, unnest(fields) AS field, unnest(kinds) AS kind FROM csv_records WHERE outcome = 'loaded')
    GROUP BY dataset, file_name
)
SELECT o.*, coalesce(null_fields, 0) AS null_fields, coalesce(text_chars, 0)::BIGINT AS text_chars,
    coalesce(amount, 0) AS amount, last_date
FROM outcomes o
LEFT JOIN controls USING (dataset, file_name)
