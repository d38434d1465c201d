-- The 150 specimens first in md5('1:' || id) order.
SELECT * FROM specimens ORDER BY md5('1:' || specimen_id::VARCHAR), specimen_id LIMIT 150
