-- 50 equal-width bins of daily returns per ticker, last bin closed, empty bins kept.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
filled AS (
  SELECT ticker, ds, last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fy
  FROM daily),
lagged AS (SELECT ticker, ds, fy, lag(fy) OVER (PARTITION BY ticker ORDER BY ds) AS prev FROM filled),
returns AS (SELECT ticker, ds, 100 * (fy / prev - 1) AS r FROM lagged WHERE fy IS NOT NULL AND prev IS NOT NULL AND prev <> 0),
stats AS (SELECT ticker, min(r) AS lo, (max(r) - min(r)) / 50.0 AS w FROM returns GROUP BY ticker),
binned AS (
  SELECT returns.ticker,
         CASE WHEN stats.w > 0 THEN least(greatest(floor((returns.r - stats.lo) / stats.w) + 1, 1), 50) ELSE 1 END::INT AS bin,
         count(*) AS c
  FROM returns JOIN stats USING (ticker) GROUP BY ALL),
grid AS (SELECT ticker, lo, w, unnest(range(1, 51)) AS bin FROM stats)
SELECT grid.ticker, grid.bin::INT AS bin, grid.lo + (grid.bin - 1) * grid.w AS lo_edge, grid.lo + grid.bin * grid.w AS hi_edge,
       coalesce(binned.c, 0)::BIGINT AS count
FROM grid LEFT JOIN binned USING (ticker, bin)
