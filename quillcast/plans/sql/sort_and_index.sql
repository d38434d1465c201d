-- Every quote row numbered from 0 per ticker by day, then close, missing ones last.
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY ds ASC NULLS LAST, close ASC NULLS LAST) - 1)::BIGINT AS idx,
       ds, close AS y
FROM quotes
