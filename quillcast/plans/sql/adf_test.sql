-- Dickey-Fuller regression of the log-close difference on the lagged log close, per ticker.
WITH logs AS (
  SELECT ticker, ds, ln(max(close) FILTER (WHERE NOT isnan(close) AND close > 0)) AS y FROM quotes GROUP BY ticker, ds
  HAVING max(close) FILTER (WHERE NOT isnan(close) AND close > 0) IS NOT NULL),
pairs AS (
  SELECT ticker, lag(y) OVER (PARTITION BY ticker ORDER BY ds) AS x, y - lag(y) OVER (PARTITION BY ticker ORDER BY ds) AS d FROM logs),
means AS (SELECT ticker, count(*) AS m, avg(x) AS mx, avg(d) AS md FROM pairs WHERE x IS NOT NULL GROUP BY ticker),
fit AS (
  SELECT ticker, any_value(m) AS m, sum((x - mx) * (d - md)) / sum((x - mx) * (x - mx)) AS b, sum((x - mx) * (x - mx)) AS sxx,
         any_value(mx) AS mx, any_value(md) AS md
  FROM pairs JOIN means USING (ticker) WHERE x IS NOT NULL GROUP BY ticker),
resid AS (
  SELECT ticker, any_value(m) AS m, any_value(b) AS b, any_value(sxx) AS sxx,
         sum((d - (md - b * mx) - b * x) * (d - (md - b * mx) - b * x)) AS ssr
  FROM pairs JOIN fit USING (ticker) WHERE x IS NOT NULL GROUP BY ticker)
SELECT ticker, m::BIGINT AS m, b, b / sqrt(ssr / (m - 2) / sxx) AS stat
FROM resid WHERE m >= 3 AND sxx <> 0 AND ssr > 1e-300
