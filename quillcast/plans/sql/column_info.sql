-- Position, Spark type name and non-null count per price bar column.
SELECT 0::INT AS position, 'source_file' AS "column", 'string' AS data_type, count(source_file)::BIGINT AS non_null FROM price_bars
UNION ALL SELECT 1, 'line_no', 'bigint', count(line_no) FROM price_bars
UNION ALL SELECT 2, 'venue', 'string', count(venue) FROM price_bars
UNION ALL SELECT 3, 'symbol', 'string', count(symbol) FROM price_bars
UNION ALL SELECT 4, 'name', 'string', count(name) FROM price_bars
UNION ALL SELECT 5, 'time_open', 'string', count(time_open) FROM price_bars
UNION ALL SELECT 6, 'time_close', 'string', count(time_close) FROM price_bars
UNION ALL SELECT 7, 'open', 'double', count(open) FROM price_bars
UNION ALL SELECT 8, 'high', 'double', count(high) FROM price_bars
UNION ALL SELECT 9, 'low', 'double', count(low) FROM price_bars
UNION ALL SELECT 10, 'close', 'double', count(close) FROM price_bars
UNION ALL SELECT 11, 'volume', 'double', count(volume) FROM price_bars
UNION ALL SELECT 12, 'market_cap', 'double', count(market_cap) FROM price_bars
UNION ALL SELECT 13, 'loaded_at', 'timestamp_ntz', count(loaded_at) FROM price_bars
