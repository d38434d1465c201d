-- Missing values per price bar column (NaN counts as missing in double columns).
SELECT 'source_file' AS "column", count(*) FILTER (WHERE source_file IS NULL)::BIGINT AS missing FROM price_bars
UNION ALL SELECT 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM price_bars
UNION ALL SELECT 'venue', count(*) FILTER (WHERE venue IS NULL) FROM price_bars
UNION ALL SELECT 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM price_bars
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM price_bars
UNION ALL SELECT 'time_open', count(*) FILTER (WHERE time_open IS NULL) FROM price_bars
UNION ALL SELECT 'time_close', count(*) FILTER (WHERE time_close IS NULL) FROM price_bars
UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL OR isnan(open)) FROM price_bars
UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR isnan(high)) FROM price_bars
UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR isnan(low)) FROM price_bars
UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR isnan(close)) FROM price_bars
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) FROM price_bars
UNION ALL SELECT 'market_cap', count(*) FILTER (WHERE market_cap IS NULL OR isnan(market_cap)) FROM price_bars
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM price_bars
