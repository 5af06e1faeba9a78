-- 1000-candle page requests of 30-minute candles covering 2022-11-01 to 2025-11-01 per known symbol.
WITH s AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM dim_symbol WHERE symbol IS NOT NULL),
b AS (SELECT epoch_ms(TIMESTAMP '2022-11-01') AS start_ms, epoch_ms(TIMESTAMP '2025-11-01') AS end_ms, 1000 * 1800000 AS span)
SELECT symbol, '30m' AS interval, page_start_ms, least(page_start_ms + span, end_ms) - 1 AS page_end_ms
FROM s, b, (SELECT unnest(range(start_ms, end_ms, span)) AS page_start_ms FROM b)
