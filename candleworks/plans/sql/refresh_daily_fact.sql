-- Daily fact after upserting the recomputed bars; new keys get ids after the largest, in key order.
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
),
kept AS (
  SELECT d.daily_id, d.symbol_id, d.date_id,
         CASE WHEN r.symbol_id IS NULL THEN d.open ELSE r.open END AS open,
         CASE WHEN r.symbol_id IS NULL THEN d.high ELSE r.high END AS high,
         CASE WHEN r.symbol_id IS NULL THEN d.low ELSE r.low END AS low,
         CASE WHEN r.symbol_id IS NULL THEN d.close ELSE r.close END AS close,
         CASE WHEN r.symbol_id IS NULL THEN d.volume ELSE r.volume END AS volume,
         CASE WHEN r.symbol_id IS NULL THEN d.quote_asset_volume ELSE r.quote_asset_volume END AS quote_asset_volume,
         CASE WHEN r.symbol_id IS NULL THEN d.season_id ELSE r.season_id END AS season_id
  FROM fact_ohlcv_daily d LEFT JOIN rolled r USING (symbol_id, date_id)
), added AS (
  SELECT (SELECT coalesce(max(daily_id), 0) FROM fact_ohlcv_daily) + row_number() OVER (ORDER BY symbol_id, date_id) AS daily_id,
         symbol_id, date_id, open, high, low, close, volume, quote_asset_volume, season_id
  FROM rolled WHERE (symbol_id, date_id) NOT IN (SELECT (symbol_id, date_id) FROM fact_ohlcv_daily)
)
SELECT * FROM kept UNION ALL SELECT * FROM added
