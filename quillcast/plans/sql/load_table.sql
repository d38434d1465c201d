-- Reader per export file by lower-cased extension, with its non-blank data line count.
WITH f AS (
  SELECT file_path, lower(regexp_extract(file_path, '\.([^./]*)$', 1)) AS ext,
         len(list_filter(string_split(regexp_replace(content, '^' || chr(65279), ''), chr(10)),
                         lambda x: trim(regexp_replace(x, chr(13) || '$', ''), ' ' || chr(9)) <> '')) AS nonblank
  FROM export_files),
r AS (
  SELECT file_path, nonblank,
         CASE ext WHEN 'csv' THEN 'csv' WHEN 'txt' THEN 'text' WHEN 'xls' THEN 'excel' WHEN 'xlsx' THEN 'excel'
                  WHEN 'pkl' THEN 'pickle' END AS reader
  FROM f)
SELECT file_path, reader, CASE WHEN reader IS NOT NULL THEN greatest(nonblank - 1, 0)::BIGINT END AS data_lines,
       CASE WHEN reader IS NULL THEN 'unknown extension' END AS error
FROM r
