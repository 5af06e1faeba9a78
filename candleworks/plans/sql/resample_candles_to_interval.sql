-- 1-second candles rolled up to 1-minute bars per symbol.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time,
         make_timestamp(CAST(floor(epoch_us(open_time) / 60000000) AS BIGINT) * 60000000) AS bucket,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(quote_asset_volume) THEN NULL ELSE quote_asset_volume END AS quote_asset_volume,
         num_trades,
         CASE WHEN isnan(taker_buy_base) THEN NULL ELSE taker_buy_base END AS taker_buy_base,
         CASE WHEN isnan(taker_buy_quote) THEN NULL ELSE taker_buy_quote END AS taker_buy_quote
  FROM candles
  WHERE ends_with(file_name, '_1s.parquet') AND open_time IS NOT NULL
), o AS (
  SELECT symbol, bucket, open FROM (
    SELECT symbol, bucket, open, row_number() OVER (PARTITION BY symbol, bucket ORDER BY open_time, open DESC) AS rn
    FROM c WHERE open IS NOT NULL) WHERE rn = 1
), cl AS (
  SELECT symbol, bucket, close FROM (
    SELECT symbol, bucket, close, row_number() OVER (PARTITION BY symbol, bucket ORDER BY open_time DESC, close DESC) AS rn
    FROM c WHERE close IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT symbol, bucket, max(high) AS high, min(low) AS low, sum(volume) AS volume,
         sum(quote_asset_volume) AS quote_asset_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades,
         sum(taker_buy_base) AS taker_buy_base, sum(taker_buy_quote) AS taker_buy_quote, count(*) AS candles
  FROM c GROUP BY symbol, bucket
)
SELECT g.symbol, g.bucket, o.open, g.high, g.low, cl.close, g.volume, g.quote_asset_volume, g.num_trades,
       g.taker_buy_base, g.taker_buy_quote, g.candles
FROM g LEFT JOIN o USING (symbol, bucket) LEFT JOIN cl USING (symbol, bucket)
