SELECT date, count(*) FILTER (NOT late) AS on_time_logs, count(*) FILTER (late) AS late_logs,
    coalesce(sum(compute_credits_consumed) FILTER (NOT late), 0) AS on_time_credits,
    coalesce(sum(compute_credits_consumed) FILTER (late), 0) AS late_credits,
    max(reported_at::DATE - date)::INT AS max_delay_days
FROM (SELECT *, reported_at >= date + 2 AS late FROM daily_usage_logs WHERE date IS NOT NULL)
GROUP BY date
