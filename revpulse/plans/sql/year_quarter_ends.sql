-- The last day of each quarter of the reporting year.
SELECT last_day(make_date(2026, 3 * n, 1)) AS anchor_date FROM range(1, 5) AS quarters(n)
