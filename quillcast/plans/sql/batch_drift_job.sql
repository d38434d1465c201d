-- Two-sample Kolmogorov-Smirnov distance of each batch's measurements from those of all other batches.
WITH measured AS (SELECT * EXCLUDE (specimen_id, label, class_name) FROM specimens),
long AS (
  SELECT batch, measurement, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM measured UNPIVOT INCLUDE NULLS (value FOR measurement IN (* EXCLUDE (batch)))),
totals AS (
  SELECT batch, measurement, count(value) AS n, count(*) - count(value) AS missing,
         sum(count(value)) OVER (PARTITION BY measurement) - count(value) AS n_rest
  FROM long GROUP BY batch, measurement),
points AS (SELECT DISTINCT measurement, value FROM long WHERE value IS NOT NULL),
counts AS (SELECT measurement, batch, value, count(*) AS c FROM long WHERE value IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT t.batch, measurement, value, n, n_rest, coalesce(c, 0) AS c, sum(coalesce(c, 0)) OVER (PARTITION BY measurement, value) AS c_all
  FROM totals t JOIN points USING (measurement) LEFT JOIN counts USING (measurement, batch, value)),
shares AS (
  SELECT batch, measurement, sum(c) OVER w / nullif(n, 0) AS own, sum(c_all - c) OVER w / nullif(n_rest, 0) AS rest
  FROM grid WINDOW w AS (PARTITION BY batch, measurement ORDER BY value)),
widest AS (SELECT batch, measurement, max(abs(own - rest)) AS distance FROM shares GROUP BY ALL)
SELECT batch, measurement, n::BIGINT AS n, missing::BIGINT AS missing, n_rest::BIGINT AS n_rest, distance
FROM totals LEFT JOIN widest USING (batch, measurement)
