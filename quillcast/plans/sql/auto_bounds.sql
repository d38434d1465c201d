-- Automatic bounds: two sample deviations beyond the extremes of the daily close.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds)
SELECT ticker, stddev_samp(y) AS sd, max(y) + 2 * stddev_samp(y) AS cap, min(y) - 2 * stddev_samp(y) AS "floor"
FROM daily WHERE y IS NOT NULL GROUP BY ticker HAVING count(y) >= 2
