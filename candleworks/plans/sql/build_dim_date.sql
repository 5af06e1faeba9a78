-- One date row per UTC date on which a 30-minute candle starts.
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
), d AS (SELECT DISTINCT CAST(open_time AS DATE) AS d FROM c WHERE open_time IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, CAST(week(d) AS INTEGER) AS week_of_year
FROM d
