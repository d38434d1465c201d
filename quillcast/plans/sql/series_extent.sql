-- Rows with a close, and first and last day, per ticker.
SELECT ticker, count(*)::BIGINT AS n, min(ds) AS first_ds, max(ds) AS last_ds
FROM quotes WHERE close IS NOT NULL GROUP BY ticker
