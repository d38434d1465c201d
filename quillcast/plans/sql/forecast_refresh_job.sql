-- Days of each series before and after the loads from 2026-12-01 on, and what its model needs.
WITH valid AS (
  SELECT venue, upper(trim(symbol)) AS symbol, CAST(CAST(substr(time_close, 1, 10) AS DATE) AS TIMESTAMP) AS ds, close AS y, loaded_at
  FROM price_bars WHERE coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AND close IS NOT NULL AND NOT isnan(close)),
latest AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid),
earlier AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid WHERE loaded_at < TIMESTAMP '2026-12-01'),
days AS (SELECT l.venue, l.symbol, l.ds, l.y, e.y AS old_y FROM latest l LEFT JOIN earlier e ON l.venue = e.venue AND l.symbol = e.symbol AND l.ds = e.ds AND e.rn = 1 WHERE l.rn = 1),
counts AS (
  SELECT venue, symbol, count(old_y) AS old_days, count(*) AS new_days, count(*) FILTER (WHERE old_y IS NULL OR old_y <> y) AS changed_days, max(ds) AS last_ds
  FROM days GROUP BY ALL)
SELECT *, CASE WHEN old_days = 0 THEN 'new' WHEN changed_days > 0 THEN 'refit' ELSE 'keep' END AS action FROM counts
