-- Column profile of the specimens: position, type, non-null and missing counts.
SELECT 0::INT AS position, 'specimen_id' AS "column", 'bigint' AS data_type, count(specimen_id)::BIGINT AS non_null, count(*) FILTER (WHERE specimen_id IS NULL)::BIGINT AS missing FROM specimens
UNION ALL SELECT 1::INT AS position, 'batch' AS "column", 'string' AS data_type, count(batch)::BIGINT AS non_null, count(*) FILTER (WHERE batch IS NULL)::BIGINT AS missing FROM specimens
UNION ALL SELECT 2::INT AS position, 'length_mm' AS "column", 'double' AS data_type, count(length_mm)::BIGINT AS non_null, count(*) FILTER (WHERE length_mm IS NULL OR isnan(length_mm))::BIGINT AS missing FROM specimens
UNION ALL SELECT 3::INT AS position, 'width_mm' AS "column", 'double' AS data_type, count(width_mm)::BIGINT AS non_null, count(*) FILTER (WHERE width_mm IS NULL OR isnan(width_mm))::BIGINT AS missing FROM specimens
UNION ALL SELECT 4::INT AS position, 'depth_mm' AS "column", 'double' AS data_type, count(depth_mm)::BIGINT AS non_null, count(*) FILTER (WHERE depth_mm IS NULL OR isnan(depth_mm))::BIGINT AS missing FROM specimens
UNION ALL SELECT 5::INT AS position, 'mass_g' AS "column", 'double' AS data_type, count(mass_g)::BIGINT AS non_null, count(*) FILTER (WHERE mass_g IS NULL OR isnan(mass_g))::BIGINT AS missing FROM specimens
UNION ALL SELECT 6::INT AS position, 'density' AS "column", 'double' AS data_type, count(density)::BIGINT AS non_null, count(*) FILTER (WHERE density IS NULL OR isnan(density))::BIGINT AS missing FROM specimens
UNION ALL SELECT 7::INT AS position, 'hue' AS "column", 'double' AS data_type, count(hue)::BIGINT AS non_null, count(*) FILTER (WHERE hue IS NULL OR isnan(hue))::BIGINT AS missing FROM specimens
UNION ALL SELECT 8::INT AS position, 'gloss' AS "column", 'double' AS data_type, count(gloss)::BIGINT AS non_null, count(*) FILTER (WHERE gloss IS NULL OR isnan(gloss))::BIGINT AS missing FROM specimens
UNION ALL SELECT 9::INT AS position, 'acidity' AS "column", 'double' AS data_type, count(acidity)::BIGINT AS non_null, count(*) FILTER (WHERE acidity IS NULL OR isnan(acidity))::BIGINT AS missing FROM specimens
UNION ALL SELECT 10::INT AS position, 'ash_pct' AS "column", 'double' AS data_type, count(ash_pct)::BIGINT AS non_null, count(*) FILTER (WHERE ash_pct IS NULL OR isnan(ash_pct))::BIGINT AS missing FROM specimens
UNION ALL SELECT 11::INT AS position, 'moisture_pct' AS "column", 'double' AS data_type, count(moisture_pct)::BIGINT AS non_null, count(*) FILTER (WHERE moisture_pct IS NULL OR isnan(moisture_pct))::BIGINT AS missing FROM specimens
UNION ALL SELECT 12::INT AS position, 'fiber_pct' AS "column", 'double' AS data_type, count(fiber_pct)::BIGINT AS non_null, count(*) FILTER (WHERE fiber_pct IS NULL OR isnan(fiber_pct))::BIGINT AS missing FROM specimens
UNION ALL SELECT 13::INT AS position, 'color_index' AS "column", 'double' AS data_type, count(color_index)::BIGINT AS non_null, count(*) FILTER (WHERE color_index IS NULL OR isnan(color_index))::BIGINT AS missing FROM specimens
UNION ALL SELECT 14::INT AS position, 'ring_count' AS "column", 'double' AS data_type, count(ring_count)::BIGINT AS non_null, count(*) FILTER (WHERE ring_count IS NULL OR isnan(ring_count))::BIGINT AS missing FROM specimens
UNION ALL SELECT 15::INT AS position, 'label' AS "column", 'int' AS data_type, count(label)::BIGINT AS non_null, count(*) FILTER (WHERE label IS NULL)::BIGINT AS missing FROM specimens
UNION ALL SELECT 16::INT AS position, 'class_name' AS "column", 'string' AS data_type, count(class_name)::BIGINT AS non_null, count(*) FILTER (WHERE class_name IS NULL)::BIGINT AS missing FROM specimens
