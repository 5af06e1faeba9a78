-- Daily closes kept only on dates where every symbol has one.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, close
  FROM candles
  WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
    AND close IS NOT NULL AND NOT isnan(close)
), r AS (
  SELECT symbol, CAST(open_time AS DATE) AS d, close,
         row_number() OVER (PARTITION BY symbol, CAST(open_time AS DATE) ORDER BY open_time DESC, close DESC) AS rn
  FROM c
), dc AS (SELECT symbol, d, close FROM r WHERE rn = 1)
SELECT symbol, d, close FROM dc
WHERE d IN (SELECT d FROM dc GROUP BY d HAVING count(*) = (SELECT count(DISTINCT symbol) FROM dc))
