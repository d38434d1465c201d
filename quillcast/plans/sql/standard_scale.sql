-- Each measurement as a z-score over its present values.
SELECT specimen_id, label,
       (length_mm - avg(CASE WHEN NOT isnan(length_mm) THEN length_mm END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(length_mm) THEN length_mm END) OVER (), 0) AS length_mm,
       (width_mm - avg(CASE WHEN NOT isnan(width_mm) THEN width_mm END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(width_mm) THEN width_mm END) OVER (), 0) AS width_mm,
       (depth_mm - avg(CASE WHEN NOT isnan(depth_mm) THEN depth_mm END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(depth_mm) THEN depth_mm END) OVER (), 0) AS depth_mm,
       (mass_g - avg(CASE WHEN NOT isnan(mass_g) THEN mass_g END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(mass_g) THEN mass_g END) OVER (), 0) AS mass_g,
       (density - avg(CASE WHEN NOT isnan(density) THEN density END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(density) THEN density END) OVER (), 0) AS density,
       (hue - avg(CASE WHEN NOT isnan(hue) THEN hue END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(hue) THEN hue END) OVER (), 0) AS hue,
       (gloss - avg(CASE WHEN NOT isnan(gloss) THEN gloss END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(gloss) THEN gloss END) OVER (), 0) AS gloss,
       (acidity - avg(CASE WHEN NOT isnan(acidity) THEN acidity END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(acidity) THEN acidity END) OVER (), 0) AS acidity,
       (ash_pct - avg(CASE WHEN NOT isnan(ash_pct) THEN ash_pct END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(ash_pct) THEN ash_pct END) OVER (), 0) AS ash_pct,
       (moisture_pct - avg(CASE WHEN NOT isnan(moisture_pct) THEN moisture_pct END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(moisture_pct) THEN moisture_pct END) OVER (), 0) AS moisture_pct,
       (fiber_pct - avg(CASE WHEN NOT isnan(fiber_pct) THEN fiber_pct END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(fiber_pct) THEN fiber_pct END) OVER (), 0) AS fiber_pct,
       (color_index - avg(CASE WHEN NOT isnan(color_index) THEN color_index END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(color_index) THEN color_index END) OVER (), 0) AS color_index,
       (ring_count - avg(CASE WHEN NOT isnan(ring_count) THEN ring_count END) OVER ()) / nullif(stddev_pop(CASE WHEN NOT isnan(ring_count) THEN ring_count END) OVER (), 0) AS ring_count
FROM specimens
