-- Quote rows as ticker, ds, y.
SELECT ticker, ds, close AS y FROM quotes
