-- Simple return of each daily close against the same symbol's previous daily close.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, close
  FROM candles
  WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
    AND close IS NOT NULL AND NOT isnan(close)
), r AS (
  SELECT symbol, CAST(open_time AS DATE) AS d, close,
         row_number() OVER (PARTITION BY symbol, CAST(open_time AS DATE) ORDER BY open_time DESC, close DESC) AS rn
  FROM c
), dc AS (SELECT symbol, d, close, lag(close) OVER (PARTITION BY symbol ORDER BY d) AS prev_close FROM r WHERE rn = 1)
SELECT symbol, d, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close END AS period_return
FROM dc
