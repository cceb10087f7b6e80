-- uses: stream_quarantine
SELECT side, date, count(*) AS logs, count(DISTINCT account_id) AS account_ids,
    coalesce(sum(compute_credits_consumed), 0) AS credits
FROM stream_quarantine
GROUP BY side, date
