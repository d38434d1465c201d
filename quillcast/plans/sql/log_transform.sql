-- Log of the positive daily closes.
WITH daily AS (SELECT ticker, ds, max(close) FILTER (WHERE NOT isnan(close)) AS y FROM quotes GROUP BY ticker, ds)
SELECT ticker, ds, ln(y) AS log_y FROM daily WHERE y > 0
