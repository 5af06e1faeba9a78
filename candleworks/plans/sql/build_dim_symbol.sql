-- Symbol attributes of the 30-minute candle files: the quote is the last four characters.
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
)
SELECT DISTINCT symbol, left(symbol, greatest(length(symbol) - 4, 0)) AS base_asset, right(symbol, 4) AS quote_asset,
       'Binance.US' AS exchange, CAST(NULL AS DATE) AS launch_date
FROM c WHERE symbol IS NOT NULL
