-- The overage prices that count, the last entered per contract and day.
SELECT contract_id, valid_from, arg_max(cents_per_credit, rate_id) AS cents_per_credit
FROM overage_rates
WHERE valid_from IS NOT NULL AND cents_per_credit >= 0
GROUP BY contract_id, valid_from
