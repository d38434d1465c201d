-- Random-walk forecasts: the last valid log close repeated for 10 dated days per ticker.
WITH daily AS (
  SELECT ticker, ds, max(close) AS y FROM quotes
  WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
  GROUP BY ticker, ds
),
last AS (SELECT ticker, arg_max(y, ds) AS y, max(ds) AS last_ds FROM daily GROUP BY ticker)
SELECT ticker, i::INT AS step, last_ds + to_days(i::INT) AS ds, ln(y) AS log_forecast, y AS price
FROM last, range(1, 11) AS t(i)
