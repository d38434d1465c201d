-- Closes of every ticker from 2024-01-01, one per ticker and day.
SELECT ticker, ds, max(close) AS close FROM quotes
WHERE close IS NOT NULL AND ds >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY ticker, ds
