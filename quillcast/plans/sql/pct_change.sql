-- Daily percentage change of the forward-filled close.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
filled AS (
  SELECT ticker, ds, last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fy
  FROM daily),
lagged AS (SELECT ticker, ds, fy, lag(fy) OVER (PARTITION BY ticker ORDER BY ds) AS prev FROM filled),
returns AS (SELECT ticker, ds, 100 * (fy / prev - 1) AS r FROM lagged WHERE fy IS NOT NULL AND prev IS NOT NULL AND prev <> 0)
SELECT ticker, ds, r FROM returns
