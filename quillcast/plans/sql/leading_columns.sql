-- The first six columns of the specimens.
SELECT specimen_id, batch, length_mm, width_mm, depth_mm, mass_g FROM specimens
