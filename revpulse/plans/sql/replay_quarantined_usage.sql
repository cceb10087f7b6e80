WITH spelled_accounts AS (
    SELECT translate(trim(account_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling,
        min(account_id) AS meant
    FROM accounts
    GROUP BY spelling
    HAVING count(*) = 1
), clean AS (
    SELECT *, false AS released FROM daily_usage_logs SEMI JOIN accounts USING (account_id)
    UNION ALL
    SELECT held.* REPLACE (meant AS account_id), true
    FROM (FROM daily_usage_logs ANTI JOIN accounts USING (account_id)) held
    JOIN spelled_accounts
        ON spelling = translate(trim(account_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), earlier AS (
    FROM {{account_health_scorecard}}
), later AS (
    WITH daily_usage_logs AS (FROM clean) FROM {{account_health_scorecard}}
)
SELECT account_id, count(released) AS clean_logs, count(*) FILTER (released) AS released_logs,
    coalesce(sum(compute_credits_consumed) FILTER (released), 0) AS released_credits,
    later.credits_consumed_90d, later.activated_arr, earlier.activated_arr AS previous_activated_arr
FROM later JOIN earlier USING (account_id) LEFT JOIN clean USING (account_id)
GROUP BY ALL
