-- uses: month_end_periods
SELECT * EXCLUDE (credit_days), credit_days * 12 / 365 AS prorated_credits
FROM month_end_periods
WHERE month(anchor_date) IN (3, 6, 9, 12)
