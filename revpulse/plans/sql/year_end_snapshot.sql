-- The snapshot on the last day of the year.
-- uses: quarter_snapshots
SELECT * FROM quarter_snapshots WHERE anchor_date = DATE '2026-12-31'
