-- Box-plot numbers of daily returns per ticker.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
filled AS (
  SELECT ticker, ds, last_value(y IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fy
  FROM daily),
lagged AS (SELECT ticker, ds, fy, lag(fy) OVER (PARTITION BY ticker ORDER BY ds) AS prev FROM filled),
returns AS (SELECT ticker, ds, 100 * (fy / prev - 1) AS r FROM lagged WHERE fy IS NOT NULL AND prev IS NOT NULL AND prev <> 0),
quart AS (
  SELECT ticker, count(*) AS n, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
  FROM returns GROUP BY ticker),
whisk AS (
  SELECT quart.ticker, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
         least(coalesce(min(r) FILTER (WHERE r >= q1 - 1.5 * (q3 - q1)), any_value(q1)), any_value(q1)) AS low_whisker,
         greatest(coalesce(max(r) FILTER (WHERE r <= q3 + 1.5 * (q3 - q1)), any_value(q3)), any_value(q3)) AS high_whisker
  FROM quart JOIN returns USING (ticker) GROUP BY quart.ticker)
SELECT whisk.ticker, n::BIGINT AS n, q1, median, q3, low_whisker, high_whisker,
       count(*) FILTER (WHERE r < low_whisker OR r > high_whisker)::BIGINT AS outliers
FROM whisk JOIN returns USING (ticker) GROUP BY ALL
