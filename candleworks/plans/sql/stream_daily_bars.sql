-- Daily bars per symbol over all 30-minute candles, as the stream leaves them once every row arrived.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, CAST(open_time AS DATE) AS d,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM candles WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
), o AS (
  SELECT symbol, d, open FROM (
    SELECT symbol, d, open, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time, open DESC) AS rn
    FROM c WHERE open IS NOT NULL) WHERE rn = 1
), cl AS (
  SELECT symbol, d, close FROM (
    SELECT symbol, d, close, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time DESC, close DESC) AS rn
    FROM c WHERE close IS NOT NULL) WHERE rn = 1
), g AS (SELECT symbol, d, max(high) AS high, min(low) AS low, sum(volume) AS volume, count(*) AS candles FROM c GROUP BY ALL)
SELECT g.symbol, g.d, o.open, g.high, g.low, cl.close, g.volume, g.candles
FROM g LEFT JOIN o USING (symbol, d) LEFT JOIN cl USING (symbol, d)
