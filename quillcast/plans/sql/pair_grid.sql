-- Pair-plot points for every ordered pair of the measurement columns among the first six.
SELECT specimen_id, 'length_mm' AS x_col, 'width_mm' AS y_col, length_mm AS x, width_mm AS y, label FROM specimens
  WHERE length_mm IS NOT NULL AND NOT isnan(length_mm) AND width_mm IS NOT NULL AND NOT isnan(width_mm)
UNION ALL SELECT specimen_id, 'length_mm' AS x_col, 'depth_mm' AS y_col, length_mm AS x, depth_mm AS y, label FROM specimens
  WHERE length_mm IS NOT NULL AND NOT isnan(length_mm) AND depth_mm IS NOT NULL AND NOT isnan(depth_mm)
UNION ALL SELECT specimen_id, 'length_mm' AS x_col, 'mass_g' AS y_col, length_mm AS x, mass_g AS y, label FROM specimens
  WHERE length_mm IS NOT NULL AND NOT isnan(length_mm) AND mass_g IS NOT NULL AND NOT isnan(mass_g)
UNION ALL SELECT specimen_id, 'width_mm' AS x_col, 'length_mm' AS y_col, width_mm AS x, length_mm AS y, label FROM specimens
  WHERE width_mm IS NOT NULL AND NOT isnan(width_mm) AND length_mm IS NOT NULL AND NOT isnan(length_mm)
UNION ALL SELECT specimen_id, 'width_mm' AS x_col, 'depth_mm' AS y_col, width_mm AS x, depth_mm AS y, label FROM specimens
  WHERE width_mm IS NOT NULL AND NOT isnan(width_mm) AND depth_mm IS NOT NULL AND NOT isnan(depth_mm)
UNION ALL SELECT specimen_id, 'width_mm' AS x_col, 'mass_g' AS y_col, width_mm AS x, mass_g AS y, label FROM specimens
  WHERE width_mm IS NOT NULL AND NOT isnan(width_mm) AND mass_g IS NOT NULL AND NOT isnan(mass_g)
UNION ALL SELECT specimen_id, 'depth_mm' AS x_col, 'length_mm' AS y_col, depth_mm AS x, length_mm AS y, label FROM specimens
  WHERE depth_mm IS NOT NULL AND NOT isnan(depth_mm) AND length_mm IS NOT NULL AND NOT isnan(length_mm)
UNION ALL SELECT specimen_id, 'depth_mm' AS x_col, 'width_mm' AS y_col, depth_mm AS x, width_mm AS y, label FROM specimens
  WHERE depth_mm IS NOT NULL AND NOT isnan(depth_mm) AND width_mm IS NOT NULL AND NOT isnan(width_mm)
UNION ALL SELECT specimen_id, 'depth_mm' AS x_col, 'mass_g' AS y_col, depth_mm AS x, mass_g AS y, label FROM specimens
  WHERE depth_mm IS NOT NULL AND NOT isnan(depth_mm) AND mass_g IS NOT NULL AND NOT isnan(mass_g)
UNION ALL SELECT specimen_id, 'mass_g' AS x_col, 'length_mm' AS y_col, mass_g AS x, length_mm AS y, label FROM specimens
  WHERE mass_g IS NOT NULL AND NOT isnan(mass_g) AND length_mm IS NOT NULL AND NOT isnan(length_mm)
UNION ALL SELECT specimen_id, 'mass_g' AS x_col, 'width_mm' AS y_col, mass_g AS x, width_mm AS y, label FROM specimens
  WHERE mass_g IS NOT NULL AND NOT isnan(mass_g) AND width_mm IS NOT NULL AND NOT isnan(width_mm)
UNION ALL SELECT specimen_id, 'mass_g' AS x_col, 'depth_mm' AS y_col, mass_g AS x, depth_mm AS y, label FROM specimens
  WHERE mass_g IS NOT NULL AND NOT isnan(mass_g) AND depth_mm IS NOT NULL AND NOT isnan(depth_mm)
