-- Distinct glyph labels.
SELECT count(DISTINCT label)::BIGINT AS n_classes FROM glyphs
