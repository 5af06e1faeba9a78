-- Daily bars rolled up from the 30-minute intraday fact, with the season of the month.
WITH r AS (
  SELECT fo.symbol_id, dt.date_id, dd.month, fo.datetime_id, fo.open, fo.high, fo.low, fo.close, fo.volume, fo.quote_asset_volume
  FROM fact_ohlcv fo JOIN dim_datetime dt ON fo.datetime_id = dt.datetime_id JOIN dim_date dd ON dt.date_id = dd.date_id
  WHERE fo.interval = '30m'
), rolled AS (
  SELECT symbol_id, date_id, arg_min(open, datetime_id) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, datetime_id) AS close, CAST(sum(volume) AS DECIMAL(24,8)) AS volume,
         CAST(sum(quote_asset_volume) AS DECIMAL(24,8)) AS quote_asset_volume,
         CAST(CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2 WHEN month IN (6, 7, 8) THEN 3 ELSE 4 END AS BIGINT) AS season_id
  FROM r GROUP BY symbol_id, date_id, month
)
SELECT * FROM rolled
