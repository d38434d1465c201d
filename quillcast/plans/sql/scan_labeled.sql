-- Specimens as id, feature list, label and class name.
SELECT specimen_id AS id, [length_mm, width_mm, depth_mm, mass_g, density, hue, gloss, acidity, ash_pct, moisture_pct, fiber_pct, color_index, ring_count] AS features, label, class_name FROM specimens
