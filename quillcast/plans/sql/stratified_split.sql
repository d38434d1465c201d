-- Seeded 80/20 split: ceil(0.2 n) test rows shared by largest remainder, first in md5('42:' || id) order per class.
WITH classes AS (SELECT label, count(*) AS nc FROM specimens GROUP BY label),
tot AS (SELECT sum(nc) AS n, ceil(0.2 * sum(nc))::BIGINT AS t FROM classes),
base AS (SELECT label, nc, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM classes, tot),
ordered AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label ASC) AS o, t - sum(base) OVER () AS leftover FROM base),
quota AS (SELECT label, base + CASE WHEN o <= leftover THEN 1 ELSE 0 END AS q FROM ordered),
ranked AS (SELECT specimen_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || specimen_id::VARCHAR), specimen_id) AS rk FROM specimens)
SELECT specimen_id, label, CASE WHEN rk <= q THEN 'test' ELSE 'train' END AS part FROM ranked JOIN quota USING (label)
