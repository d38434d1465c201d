-- Each distinct close-time text and its strict parse.
SELECT raw, CASE WHEN coalesce(regexp_full_match(raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z'), false)
                 THEN try_strptime(raw, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
FROM (SELECT DISTINCT time_close AS raw FROM price_bars WHERE time_close IS NOT NULL)
