-- Warehouse daily bars rolled from the intraday fact reconciled with bars resampled from the candle files.
WITH r AS (
  SELECT fo.symbol_id, dt.date_id, fo.datetime_id, fo.open, fo.high, fo.low, fo.close
  FROM fact_ohlcv fo JOIN dim_datetime dt ON fo.datetime_id = dt.datetime_id JOIN dim_date dd ON dt.date_id = dd.date_id
  WHERE fo.interval = '30m'
), w AS (
  SELECT s.symbol, dd.d, arg_min(open, datetime_id) AS open, max(high) AS high, min(low) AS low, arg_max(close, datetime_id) AS close
  FROM r JOIN dim_symbol s USING (symbol_id) JOIN dim_date dd USING (date_id) GROUP BY s.symbol, dd.d
), c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, CAST(open_time AS DATE) AS d,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM candles WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
), o AS (
  SELECT symbol, d, open FROM (
    SELECT symbol, d, open, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time, open DESC) AS rn
    FROM c WHERE open IS NOT NULL) WHERE rn = 1
), cl AS (
  SELECT symbol, d, close FROM (
    SELECT symbol, d, close, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time DESC, close DESC) AS rn
    FROM c WHERE close IS NOT NULL) WHERE rn = 1
), hl AS (SELECT symbol, d, max(high) AS high, min(low) AS low FROM c GROUP BY ALL),
f AS (
  SELECT hl.symbol, hl.d, CAST(CAST(o.open AS VARCHAR) AS DECIMAL(18,6)) AS open, CAST(CAST(hl.high AS VARCHAR) AS DECIMAL(18,6)) AS high,
         CAST(CAST(hl.low AS VARCHAR) AS DECIMAL(18,6)) AS low, CAST(CAST(cl.close AS VARCHAR) AS DECIMAL(18,6)) AS close
  FROM hl JOIN o USING (symbol, d) JOIN cl USING (symbol, d)
  WHERE hl.high IS NOT NULL AND hl.low IS NOT NULL
)
SELECT coalesce(w.symbol, f.symbol) AS symbol, coalesce(w.d, f.d) AS d,
       w.symbol IS NOT NULL AS in_warehouse, f.symbol IS NOT NULL AS in_files,
       CASE WHEN w.symbol IS NOT NULL AND f.symbol IS NOT NULL
            THEN w.open = f.open AND w.high = f.high AND w.low = f.low AND w.close = f.close END AS matches
FROM w FULL OUTER JOIN f ON w.symbol = f.symbol AND w.d = f.d
