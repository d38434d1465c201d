-- Rejected price bar rows and files per series and reason.
WITH tagged AS (
  SELECT venue, upper(trim(symbol)) AS symbol, source_file,
         CASE WHEN NOT coalesce(regexp_full_match(time_close, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z') AND try_strptime(substr(time_close, 1, 10), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_time' WHEN close IS NULL OR isnan(close) THEN 'no_close' END AS reason
  FROM price_bars)
SELECT venue, symbol, reason, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files
FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
