-- Ids for every symbol of the candle table: known symbols keep theirs, new ones follow in symbol order.
WITH k AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM candles WHERE symbol IS NOT NULL)
SELECT symbol, symbol_id, false AS is_new FROM dim_symbol
UNION ALL
SELECT symbol, (SELECT coalesce(max(symbol_id), 0) FROM dim_symbol) + row_number() OVER (ORDER BY symbol), true
FROM k WHERE symbol NOT IN (SELECT symbol FROM dim_symbol)
