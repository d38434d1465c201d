-- length_mm blanked in the round-half-even(6%) specimens first in md5('7:' || id) order.
WITH picked AS (
  SELECT specimen_id FROM specimens ORDER BY md5('7:' || specimen_id::VARCHAR), specimen_id
  LIMIT (SELECT round_even(0.06 * count(*), 0)::BIGINT FROM specimens))
SELECT specimen_id, batch, CASE WHEN specimen_id IN (SELECT specimen_id FROM picked) THEN NULL ELSE length_mm END AS length_mm,
       width_mm, depth_mm, mass_g, density, hue, gloss, acidity, ash_pct, moisture_pct, fiber_pct, color_index, ring_count,
       label, class_name
FROM specimens
