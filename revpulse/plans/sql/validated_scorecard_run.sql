WITH logs AS (
    SELECT log_id, account_id, date, compute_credits_consumed, count(*) - 1 AS repeats,
        (compute_credits_consumed < 0) IS TRUE AS unsound
    FROM daily_usage_logs
    GROUP BY log_id, account_id, date, compute_credits_consumed
), deals AS (
    SELECT *, (start_date >= end_date OR annual_commit_dollars < 0) IS TRUE AS unsound FROM contracts
), scored AS (
    WITH daily_usage_logs AS (FROM logs WHERE NOT unsound), contracts AS (FROM deals WHERE NOT unsound)
    FROM {{account_health_scorecard}}
)
SELECT s.*,
    (SELECT coalesce(sum(repeats), 0)::BIGINT FROM logs WHERE account_id = s.account_id) AS repeats_dropped,
    (SELECT count(*) FROM logs WHERE account_id = s.account_id AND unsound) AS logs_quarantined,
    (SELECT count(*) FROM deals WHERE account_id = s.account_id AND unsound) AS contracts_quarantined
FROM scored s
