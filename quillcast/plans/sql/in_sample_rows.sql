-- Regressor rows whose ticker and day have a close.
SELECT s.* FROM daily_signals AS s
WHERE EXISTS (SELECT 1 FROM quotes AS q WHERE q.close IS NOT NULL AND q.ticker = s.ticker AND q.ds = s.ds)
