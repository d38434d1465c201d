-- Box-plot numbers of daily returns of each cleaned price series.
WITH valid AS (
  SELECT venue, upper(trim(symbol)) AS symbol, CAST(CAST(substr(time_close, 1, 10) AS DATE) AS TIMESTAMP) AS ds, close AS y, loaded_at
  FROM price_bars WHERE coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AND close IS NOT NULL AND NOT isnan(close)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid),
clean AS (SELECT venue, symbol, ds, y, loaded_at FROM ranked WHERE rn = 1),
lagged AS (SELECT venue, symbol, y, lag(y) OVER (PARTITION BY venue, symbol ORDER BY ds) AS prev FROM clean),
returns AS (SELECT venue, symbol, 100 * (y / prev - 1) AS r FROM lagged WHERE prev IS NOT NULL AND prev <> 0),
quart AS (
  SELECT venue, symbol, count(*) AS n, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
  FROM returns GROUP BY venue, symbol),
whisk AS (
  SELECT venue, symbol, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
         least(coalesce(min(r) FILTER (WHERE r >= q1 - 1.5 * (q3 - q1)), any_value(q1)), any_value(q1)) AS low_whisker,
         greatest(coalesce(max(r) FILTER (WHERE r <= q3 + 1.5 * (q3 - q1)), any_value(q3)), any_value(q3)) AS high_whisker
  FROM quart JOIN returns USING (venue, symbol) GROUP BY venue, symbol)
SELECT venue, symbol, n::BIGINT AS n, q1, median, q3, low_whisker, high_whisker,
       count(*) FILTER (WHERE r < low_whisker OR r > high_whisker)::BIGINT AS outliers
FROM whisk JOIN returns USING (venue, symbol) GROUP BY ALL
