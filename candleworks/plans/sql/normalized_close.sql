-- Aligned close divided by the symbol's first aligned close.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, close
  FROM candles
  WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
    AND close IS NOT NULL AND NOT isnan(close)
), r AS (
  SELECT symbol, CAST(open_time AS DATE) AS d, close,
         row_number() OVER (PARTITION BY symbol, CAST(open_time AS DATE) ORDER BY open_time DESC, close DESC) AS rn
  FROM c
), dc AS (SELECT symbol, d, close FROM r WHERE rn = 1),
a AS (
  SELECT symbol, d, close FROM dc
  WHERE d IN (SELECT d FROM dc GROUP BY d HAVING count(*) = (SELECT count(DISTINCT symbol) FROM dc))
), lr AS (
  SELECT symbol, d, close, lag(close) OVER (PARTITION BY symbol ORDER BY d) AS prev FROM a
), ret AS (
  SELECT symbol, d, ln(close / prev) AS log_return FROM lr WHERE close > 0 AND prev > 0
)
SELECT symbol, d,
       CASE WHEN first_value(close) OVER (PARTITION BY symbol ORDER BY d) = 0 THEN NULL
            ELSE close / first_value(close) OVER (PARTITION BY symbol ORDER BY d) END AS price_index
FROM a
