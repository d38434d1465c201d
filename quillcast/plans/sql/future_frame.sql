-- History days with a close plus a 12-day horizon per ticker.
WITH hist AS (SELECT DISTINCT ticker, ds FROM quotes WHERE close IS NOT NULL),
last AS (SELECT ticker, max(ds) AS last_ds FROM hist GROUP BY ticker)
SELECT ticker, ds, true AS is_history FROM hist
UNION ALL
SELECT ticker, last_ds + to_days(i::INT) AS ds, false AS is_history FROM last, range(1, 13) AS t(i)
