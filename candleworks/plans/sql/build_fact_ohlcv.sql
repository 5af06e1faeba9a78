-- Intraday fact rows for 30-minute candles of known symbols, in warehouse types.
WITH c AS (
  SELECT file_name, upper(trim(symbol)) AS symbol, open_time,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(quote_asset_volume) THEN NULL ELSE quote_asset_volume END AS quote_asset_volume,
         num_trades,
         CASE WHEN isnan(taker_buy_base) THEN NULL ELSE taker_buy_base END AS taker_buy_base,
         CASE WHEN isnan(taker_buy_quote) THEN NULL ELSE taker_buy_quote END AS taker_buy_quote
  FROM candles WHERE ends_with(file_name, '_30m.parquet')
), f AS (
  SELECT s.symbol_id, CAST(strftime(open_time, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor(microsecond(open_time) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0') AS BIGINT) AS datetime_id, '30m' AS interval,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(18,6)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(18,6)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(18,6)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(18,6)) AS close,
         CAST(CAST(volume AS VARCHAR) AS DECIMAL(24,8)) AS volume, CAST(CAST(quote_asset_volume AS VARCHAR) AS DECIMAL(24,8)) AS quote_asset_volume,
         CAST(num_trades AS INTEGER) AS num_trades, CAST(CAST(taker_buy_base AS VARCHAR) AS DECIMAL(24,8)) AS taker_buy_base,
         CAST(CAST(taker_buy_quote AS VARCHAR) AS DECIMAL(24,8)) AS taker_buy_quote
  FROM c JOIN dim_symbol s USING (symbol)
  WHERE open_time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND quote_asset_volume IS NOT NULL AND num_trades IS NOT NULL
    AND taker_buy_base IS NOT NULL AND taker_buy_quote IS NOT NULL
)
SELECT * FROM f
