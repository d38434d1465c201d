-- Mean absolute daily return of each cleaned price series on each region's special days and on other days.
WITH valid AS (
  SELECT venue, upper(trim(symbol)) AS symbol, CAST(substr(time_close, 1, 10) AS DATE) AS ds, close AS y, loaded_at
  FROM price_bars WHERE coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) AND close IS NOT NULL AND NOT isnan(close)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, ds ORDER BY loaded_at DESC, y DESC) AS rn FROM valid),
lagged AS (SELECT venue, symbol, ds, y, lag(y) OVER (PARTITION BY venue, symbol ORDER BY ds) AS prev FROM ranked WHERE rn = 1),
moves AS (SELECT venue, symbol, ds, abs(100 * (y / prev - 1)) AS move FROM lagged WHERE prev IS NOT NULL AND prev <> 0),
special AS (
  SELECT DISTINCT region, d.ds::DATE AS ds
  FROM holidays h, LATERAL (SELECT unnest(generate_series(h.ds + h.lower_window, h.ds + h.upper_window, INTERVAL 1 DAY)) AS ds) d),
regions AS (SELECT DISTINCT region FROM holidays)
SELECT venue, symbol, r.region, count(s.ds)::BIGINT AS n_special, count(*) FILTER (WHERE s.ds IS NULL)::BIGINT AS n_other,
       avg(move) FILTER (WHERE s.ds IS NOT NULL) AS special_move, avg(move) FILTER (WHERE s.ds IS NULL) AS other_move
FROM moves m CROSS JOIN regions r LEFT JOIN special s ON s.region = r.region AND s.ds = m.ds
GROUP BY venue, symbol, r.region
