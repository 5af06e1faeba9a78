-- One datetime row per distinct 30-minute candle start.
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
), t AS (SELECT DISTINCT open_time FROM c WHERE open_time IS NOT NULL)
SELECT CAST(strftime(open_time, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor(microsecond(open_time) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0') AS BIGINT) AS datetime_id, open_time AS dt, CAST(strftime(open_time, '%Y%m%d') AS BIGINT) AS date_id,
       CAST(hour(open_time) AS INTEGER) AS hour, CAST(minute(open_time) AS INTEGER) AS minute,
       CAST(second(open_time) AS INTEGER) AS second
FROM t
