-- Every CSV record with its fields as text, their kinds (text, date, double, long) and its outcome.
WITH split AS (
    SELECT dataset, file_name, line_no, line_id,
        string_split(CASE dataset WHEN 'contracts' THEN 't t d d f l' WHEN 'csm_rep' THEN 't t t t'
                                  WHEN 'accounts' THEN 't t t t' ELSE 't t d f' END, ' ') AS kinds,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS sound,
        [nullif(if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[:-2]), '')
         FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')] AS fields
    FROM csv_lines
    WHERE dataset IN ('csm_rep', 'accounts', 'contracts', 'daily_usage_logs', 'account_health')
        AND line_no <> 1 AND line_text <> ''
)
SELECT *,
    CASE WHEN NOT sound OR len(fields) <> len(kinds) THEN 'bad_shape'
         WHEN list_contains([f IS NOT NULL AND CASE kinds[i]
                WHEN 'd' THEN regexp_full_match(f, '\d{4}-\d\d-\d\d') AND try_cast(f AS DATE) >= DATE '0001-01-01'
                WHEN 'f' THEN regexp_full_match(f, '-?\d+(\.\d+)?') AND isfinite(try_cast(f AS DOUBLE))
                WHEN 'l' THEN regexp_full_match(f, '-?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
                ELSE true END IS NOT TRUE FOR f, i IN fields], true) THEN 'bad_value'
         WHEN fields[if(dataset = 'account_health', 2, 1)] IS NULL THEN 'no_key'
         ELSE 'loaded' END AS outcome
FROM split
