-- Daily fact by symbol and date after loading passing 30-minute files and refreshing the daily bars.
WITH n AS (
  SELECT file_name, upper(trim(symbol)) AS symbol, symbol AS raw_symbol, open_time,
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
), gk AS (
  SELECT file_name, raw_symbol, open_time, count(*) AS cnt,
         bool_or(open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                 OR quote_asset_volume IS NULL OR num_trades IS NULL OR taker_buy_base IS NULL
                 OR taker_buy_quote IS NULL OR symbol IS NULL) AS missing,
         bool_or(coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false)
                 OR coalesce(close < 0, false) OR coalesce(volume < 0, false) OR coalesce(quote_asset_volume < 0, false)
                 OR coalesce(num_trades < 0, false) OR coalesce(taker_buy_base < 0, false)
                 OR coalesce(taker_buy_quote < 0, false)) AS negative,
         bool_or(coalesce(high < greatest(open, close, low), false) OR coalesce(low > least(open, close, high), false)) AS invalid
  FROM n GROUP BY ALL
), passing AS (
  SELECT file_name FROM gk GROUP BY file_name
  HAVING NOT bool_or(cnt > 1) AND NOT bool_or(missing) AND NOT bool_or(negative) AND NOT bool_or(invalid)
     AND (SELECT count(DISTINCT symbol) FROM n WHERE n.file_name = gk.file_name) <= 1
), c AS (SELECT * FROM n WHERE file_name IN (SELECT file_name FROM passing)),
ds AS (
  SELECT d.symbol_id, d.symbol FROM dim_symbol d
  UNION ALL
  SELECT (SELECT coalesce(max(symbol_id), 0) FROM dim_symbol) + row_number() OVER (ORDER BY symbol), symbol
  FROM (SELECT DISTINCT symbol FROM c WHERE symbol IS NOT NULL) WHERE symbol NOT IN (SELECT symbol FROM dim_symbol)
),
u0 AS (
  SELECT file_name, open_time, s.symbol_id, CAST(strftime(open_time, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor(microsecond(open_time) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0') AS BIGINT) AS datetime_id, '30m' AS interval,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(18,6)) AS open, CAST(CAST(high AS VARCHAR) AS DECIMAL(18,6)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(18,6)) AS low, CAST(CAST(close AS VARCHAR) AS DECIMAL(18,6)) AS close,
         CAST(CAST(volume AS VARCHAR) AS DECIMAL(24,8)) AS volume, CAST(CAST(quote_asset_volume AS VARCHAR) AS DECIMAL(24,8)) AS quote_asset_volume,
         CAST(num_trades AS INTEGER) AS num_trades, CAST(CAST(taker_buy_base AS VARCHAR) AS DECIMAL(24,8)) AS taker_buy_base,
         CAST(CAST(taker_buy_quote AS VARCHAR) AS DECIMAL(24,8)) AS taker_buy_quote
  FROM c JOIN ds s USING (symbol)
  WHERE open_time IS NOT NULL
), u AS (
  SELECT symbol_id, datetime_id, interval,
         arg_max((open, high, low, close, volume, quote_asset_volume, num_trades, taker_buy_base, taker_buy_quote),
                 (file_name, open_time, open, high, low, close, volume, quote_asset_volume, num_trades, taker_buy_base, taker_buy_quote)) AS v
  FROM u0 GROUP BY ALL
), merged AS (
  SELECT f.ohlcv_id, f.symbol_id, f.datetime_id, f.interval,
         CASE WHEN u.v IS NULL THEN f.open ELSE u.v[1] END AS open,
         CASE WHEN u.v IS NULL THEN f.high ELSE u.v[2] END AS high,
         CASE WHEN u.v IS NULL THEN f.low ELSE u.v[3] END AS low,
         CASE WHEN u.v IS NULL THEN f.close ELSE u.v[4] END AS close,
         CASE WHEN u.v IS NULL THEN f.volume ELSE u.v[5] END AS volume,
         CASE WHEN u.v IS NULL THEN f.quote_asset_volume ELSE u.v[6] END AS quote_asset_volume,
         CASE WHEN u.v IS NULL THEN f.num_trades ELSE u.v[7] END AS num_trades,
         CASE WHEN u.v IS NULL THEN f.taker_buy_base ELSE u.v[8] END AS taker_buy_base,
         CASE WHEN u.v IS NULL THEN f.taker_buy_quote ELSE u.v[9] END AS taker_buy_quote
  FROM fact_ohlcv f LEFT JOIN u USING (symbol_id, datetime_id, interval)
  UNION ALL
  SELECT (SELECT coalesce(max(ohlcv_id), 0) FROM fact_ohlcv) + row_number() OVER (ORDER BY symbol_id, datetime_id, interval),
         symbol_id, datetime_id, interval, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9]
  FROM u WHERE (symbol_id, datetime_id, interval) NOT IN (SELECT (symbol_id, datetime_id, interval) FROM fact_ohlcv)
),
dts AS (
  SELECT datetime_id, date_id FROM dim_datetime
  UNION ALL
  SELECT DISTINCT CAST(strftime(open_time, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor(microsecond(open_time) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0') AS BIGINT), CAST(strftime(open_time, '%Y%m%d') AS BIGINT) FROM c
  WHERE open_time IS NOT NULL AND CAST(strftime(open_time, '%Y%m%d%H%M%S') || lpad(CAST(CAST(floor(microsecond(open_time) / 1000) AS BIGINT) % 1000 AS VARCHAR), 3, '0') AS BIGINT) NOT IN (SELECT datetime_id FROM dim_datetime)
), dds AS (
  SELECT date_id, d FROM dim_date
  UNION ALL
  SELECT DISTINCT CAST(strftime(open_time, '%Y%m%d') AS BIGINT), CAST(open_time AS DATE) FROM c
  WHERE open_time IS NOT NULL AND CAST(strftime(open_time, '%Y%m%d') AS BIGINT) NOT IN (SELECT date_id FROM dim_date)
), rr AS (
  SELECT m.symbol_id, dts.date_id, month(dds.d) AS month, m.datetime_id, m.open, m.high, m.low, m.close, m.volume, m.quote_asset_volume
  FROM merged m JOIN dts USING (datetime_id) JOIN dds ON dts.date_id = dds.date_id
  WHERE m.interval = '30m'
), rolled AS (
  SELECT symbol_id, date_id, arg_min(open, datetime_id) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, datetime_id) AS close, CAST(sum(volume) AS DECIMAL(24,8)) AS volume,
         CAST(sum(quote_asset_volume) AS DECIMAL(24,8)) AS quote_asset_volume,
         CAST(CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2 WHEN month IN (6, 7, 8) THEN 3 ELSE 4 END AS BIGINT) AS season_id
  FROM rr GROUP BY symbol_id, date_id, month
), daily AS (
  SELECT d.symbol_id, d.date_id,
         CASE WHEN r.symbol_id IS NULL THEN d.open ELSE r.open END AS open,
         CASE WHEN r.symbol_id IS NULL THEN d.high ELSE r.high END AS high,
         CASE WHEN r.symbol_id IS NULL THEN d.low ELSE r.low END AS low,
         CASE WHEN r.symbol_id IS NULL THEN d.close ELSE r.close END AS close,
         CASE WHEN r.symbol_id IS NULL THEN d.volume ELSE r.volume END AS volume,
         CASE WHEN r.symbol_id IS NULL THEN d.quote_asset_volume ELSE r.quote_asset_volume END AS quote_asset_volume,
         CASE WHEN r.symbol_id IS NULL THEN d.season_id ELSE r.season_id END AS season_id
  FROM fact_ohlcv_daily d LEFT JOIN rolled r USING (symbol_id, date_id)
  UNION ALL
  SELECT * FROM rolled WHERE (symbol_id, date_id) NOT IN (SELECT (symbol_id, date_id) FROM fact_ohlcv_daily)
)
SELECT ds.symbol, dds.d, daily.open, daily.high, daily.low, daily.close, daily.volume, daily.quote_asset_volume, daily.season_id
FROM daily JOIN ds USING (symbol_id) JOIN dds USING (date_id)
