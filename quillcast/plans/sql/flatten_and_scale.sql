-- 8 x 8 glyph images as 64 row-major values divided by 16.
SELECT glyph_id, list_transform(flatten(image), lambda v: (v / 16)::FLOAT) AS features, label FROM glyphs
WHERE len(image) = 8 AND list_bool_and(list_transform(image, lambda r: coalesce(len(r) = 8, false)))
