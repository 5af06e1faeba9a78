-- Intraday return and daily range of each resampled daily bar.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, CAST(open_time AS DATE) AS d,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM candles
  WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
), o AS (
  SELECT symbol, d, open, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time, open DESC) AS rn
  FROM c WHERE open IS NOT NULL
), cl AS (
  SELECT symbol, d, close, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time DESC, close DESC) AS rn
  FROM c WHERE close IS NOT NULL
), hl AS (SELECT symbol, d, max(high) AS high, min(low) AS low FROM c GROUP BY symbol, d),
daily AS (
  SELECT hl.symbol, hl.d, o.open, hl.high, hl.low, cl.close
  FROM hl JOIN o ON o.symbol = hl.symbol AND o.d = hl.d AND o.rn = 1
          JOIN cl ON cl.symbol = hl.symbol AND cl.d = hl.d AND cl.rn = 1
  WHERE hl.high IS NOT NULL AND hl.low IS NOT NULL
), m AS (
  SELECT symbol, d, open, high, low, close,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open END AS intraday_return,
         CASE WHEN open = 0 THEN NULL ELSE (high - low) / open END AS daily_range
  FROM daily
)
SELECT * FROM m
