-- The first 10 specimens by id.
SELECT * FROM specimens ORDER BY specimen_id LIMIT 10
