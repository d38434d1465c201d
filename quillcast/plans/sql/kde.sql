-- Gaussian density of daily returns on 200 points, Scott bandwidth, scaled to 50-bin counts.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
filled AS (
  SELECT ticker, ds, last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fy
  FROM daily),
lagged AS (SELECT ticker, ds, fy, lag(fy) OVER (PARTITION BY ticker ORDER BY ds) AS prev FROM filled),
returns AS (SELECT ticker, ds, 100 * (fy / prev - 1) AS r FROM lagged WHERE fy IS NOT NULL AND prev IS NOT NULL AND prev <> 0),
stats AS (
  SELECT ticker, count(*) AS n, min(r) AS lo, max(r) AS hi, stddev_samp(r) * pow(count(*), -0.2) AS bw
  FROM returns GROUP BY ticker HAVING count(*) >= 2 AND stddev_samp(r) > 0),
grid AS (SELECT ticker, n, lo, hi, bw, unnest(range(1, 201)) AS point FROM stats),
pts AS (SELECT *, lo + (point - 1) * ((hi - lo) / 199.0) AS x FROM grid),
dens AS (
  SELECT pts.ticker, pts.point, pts.x, pts.n, pts.hi - pts.lo AS span,
         avg(exp(-((pts.x - returns.r) / pts.bw) * ((pts.x - returns.r) / pts.bw) / 2)) / (pts.bw * sqrt(2 * pi())) AS density
  FROM pts JOIN returns USING (ticker) GROUP BY pts.ticker, pts.point, pts.x, pts.n, pts.hi, pts.lo, pts.bw)
SELECT ticker, point::INT AS point, x, density, density * n * span / 50 AS scaled FROM dens
