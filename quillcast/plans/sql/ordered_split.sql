-- First floor(0.9 n) days of each ticker train, the rest test.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
numbered AS (
  SELECT ticker, ds, y, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS rn, count(*) OVER (PARTITION BY ticker) AS n
  FROM daily WHERE y IS NOT NULL)
SELECT ticker, ds, y, CASE WHEN rn <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS part FROM numbered
