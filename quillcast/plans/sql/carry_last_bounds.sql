-- Each bound series' row on its latest day; larger cap, then floor, on ties.
SELECT venue, symbol, ds AS last_ds, cap, "floor" FROM (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY ds DESC, cap DESC NULLS LAST, "floor" DESC NULLS LAST) AS rn
  FROM price_bounds)
WHERE rn = 1
