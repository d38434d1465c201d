-- One fold per held-out day with the extent of every earlier day.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds),
numbered AS (
  SELECT ticker, ds, y, row_number() OVER w AS rn, count(*) OVER (PARTITION BY ticker) AS n,
         min(ds) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_before, lag(ds) OVER w AS last_before
  FROM daily WHERE y IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY ds))
SELECT ticker, ds, y, (rn - 1)::BIGINT AS history_n, first_before AS history_first_ds, last_before AS history_last_ds
FROM numbered WHERE rn > floor(0.9 * n)
