-- Gaps, stalls and stopped feeds of each cleaned price series.
WITH valid AS (
  SELECT venue, upper(trim(symbol)) AS symbol, CAST(CAST(substr(time_close, 1, 10) AS DATE) AS TIMESTAMP) AS ds, close AS y, loaded_at
  FROM price_bars WHERE coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AND close IS NOT NULL AND NOT isnan(close)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid),
clean AS (SELECT venue, symbol, ds, y, loaded_at FROM ranked WHERE rn = 1),
steps AS (
  SELECT *, lag(ds) OVER w AS before, coalesce(y <> lag(y) OVER w, true) AS changed
  FROM clean WINDOW w AS (PARTITION BY venue, symbol ORDER BY ds)),
runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY venue, symbol ORDER BY ds) AS run FROM steps),
stalls AS (SELECT venue, symbol, max(n) AS longest_stall FROM (SELECT venue, symbol, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL)
SELECT venue, symbol, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS days,
  date_diff('day', min(ds), max(ds)) + 1 - count(*) AS missing_days,
  coalesce(max(date_diff('day', before, ds) - 1), 0) AS longest_gap, any_value(longest_stall) AS longest_stall,
  count(*) FILTER (WHERE y <= 0) AS non_positive, date_diff('day', max(ds), (SELECT max(ds) FROM clean)) AS days_behind
FROM runs JOIN stalls USING (venue, symbol) GROUP BY venue, symbol
