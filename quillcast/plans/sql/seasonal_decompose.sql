-- Weekly additive decomposition of the daily close.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
win AS (
  SELECT ticker, ds, y, row_number() OVER w - 1 AS rn, count(*) OVER (PARTITION BY ticker) AS n,
         avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS ma
  FROM daily WHERE y IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY ds)),
trended AS (SELECT *, CASE WHEN rn >= 3 AND rn < n - 3 THEN ma END AS trend, rn % 7 AS phase FROM win),
phase_means AS (SELECT ticker, phase, avg(y - trend) AS m FROM trended GROUP BY ticker, phase),
seasonal AS (SELECT ticker, phase, m - avg(m) OVER (PARTITION BY ticker) AS seasonal FROM phase_means)
SELECT t.ticker, t.ds, t.y, t.trend, s.seasonal, t.y - t.trend - s.seasonal AS resid
FROM trended AS t LEFT JOIN seasonal AS s USING (ticker, phase)
