-- uses: account_days
WITH months AS (
    SELECT account_id, year(date)::INT AS year, month(date)::INT AS month, sum(logs)::BIGINT AS logs,
        count(*) AS active_days, sum(credits) AS credits
    FROM account_days
    GROUP BY 1, 2, 3
)
SELECT *, if(sum(credits) OVER account_year > 0, credits / sum(credits) OVER account_year, NULL) AS share_of_year
FROM months
WINDOW account_year AS (PARTITION BY account_id, year)
