-- uses: account_days
SELECT * FROM account_days
