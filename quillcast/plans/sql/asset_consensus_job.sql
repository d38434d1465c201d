WITH clean AS (
-- One validated close per series and day: latest load wins, ties to the larger close.
WITH valid AS (
  SELECT venue, upper(trim(symbol)) AS symbol, CAST(CAST(substr(time_close, 1, 10) AS DATE) AS TIMESTAMP) AS ds, close AS y, loaded_at
  FROM price_bars WHERE coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AND close IS NOT NULL AND NOT isnan(close)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid),
clean AS (SELECT venue, symbol, ds, y, loaded_at FROM ranked WHERE rn = 1)
SELECT * FROM clean
)
SELECT symbol, ds, count(*) AS venues, median(y) AS y, min(y) AS low, max(y) AS high
FROM clean
GROUP BY symbol, ds
