WITH RECURSIVE rated AS (
    SELECT account_id, industry, date, min(health_color) AS color
    FROM account_health JOIN accounts USING (account_id)
    WHERE date <= DATE '2026-12-31' AND health_color IN ('Green', 'Yellow', 'Red')
    GROUP BY account_id, industry, date
), moves AS (
    SELECT r.industry, r.color AS left_color, n.color AS reached_color, unnest(['Green', 'Yellow', 'Red']) AS from_color
    FROM rated r JOIN rated n ON n.account_id = r.account_id AND n.date = r.date + 7
), one_week AS (
    SELECT industry, from_color, to_color,
        coalesce(avg((reached_color = to_color)::INT) FILTER (left_color = from_color), (from_color = to_color)::INT)
            AS probability
    FROM (SELECT *, unnest(['Green', 'Yellow', 'Red']) AS to_color FROM moves)
    GROUP BY industry, from_color, to_color
), outlook AS (
    SELECT industry, from_color, to_color, 1 AS weeks_ahead, probability FROM one_week
    UNION ALL
    SELECT o.industry, o.from_color, w.to_color, weeks_ahead + 1, sum(o.probability * w.probability)
    FROM outlook o JOIN one_week w ON w.industry IS NOT DISTINCT FROM o.industry AND w.from_color = o.to_color
    WHERE weeks_ahead < 13
    GROUP BY o.industry, o.from_color, w.to_color, weeks_ahead
)
SELECT * FROM outlook
