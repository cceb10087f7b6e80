-- Every day of the reporting year.
SELECT DATE '2026-01-01' + n::INT AS date FROM range(365) AS days(n)
