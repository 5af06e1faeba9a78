-- Counts of aligned log returns in 55 equal-width bins over each symbol's range.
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
),
st0 AS (SELECT symbol, min(log_return) AS lo0, max(log_return) AS hi0 FROM ret GROUP BY symbol),
st AS (
  SELECT symbol,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM st0
), b AS (
  SELECT ret.symbol, CAST(least(54, floor((log_return - lo) / (hi - lo) * 55)) AS INTEGER) AS bin
  FROM ret JOIN st USING (symbol)
), cnt AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY symbol, bin),
grid AS (SELECT symbol, lo, hi, CAST(unnest(range(55)) AS INTEGER) AS bin FROM st)
SELECT grid.symbol, grid.bin,
       lo + grid.bin * ((hi - lo) / 55) AS lower,
       lo + (grid.bin + 1) * ((hi - lo) / 55) AS upper,
       coalesce(cnt.n, 0) AS returns
FROM grid LEFT JOIN cnt ON grid.symbol = cnt.symbol AND grid.bin = cnt.bin
