-- Quote rows with no null or NaN value.
SELECT * FROM quotes
WHERE ticker IS NOT NULL AND ds IS NOT NULL AND volume IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND adj_close IS NOT NULL AND NOT isnan(adj_close)
