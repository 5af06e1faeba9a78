-- Critical defects and gaps per 30-minute candle file.
WITH c AS (
  SELECT file_name, upper(trim(symbol)) AS symbol, symbol AS raw_symbol, open_time,
         regexp_extract(file_name, '_([^_/]*?)(\.parquet)?$', 1) AS interval,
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
), f AS (
  SELECT *,
         (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT + (volume IS NULL)::INT
         + (quote_asset_volume IS NULL)::INT + (num_trades IS NULL)::INT + (taker_buy_base IS NULL)::INT
         + (taker_buy_quote IS NULL)::INT AS parse_errors,
         coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false)
         OR coalesce(volume < 0, false) OR coalesce(quote_asset_volume < 0, false) OR coalesce(num_trades < 0, false)
         OR coalesce(taker_buy_base < 0, false) OR coalesce(taker_buy_quote < 0, false) AS negative,
         coalesce(high < greatest(open, close, low), false) OR coalesce(low > least(open, close, high), false) AS invalid
  FROM c
), q AS (
  SELECT *, parse_errors + (open_time IS NULL)::INT + (symbol IS NULL)::INT AS missing_cells FROM f
),
ft AS (
  SELECT DISTINCT file_name, open_time, CASE regexp_extract(interval, '^[0-9]+([smhdw])$', 1)
           WHEN 's' THEN 1000000 WHEN 'm' THEN 60000000 WHEN 'h' THEN 3600000000
           WHEN 'd' THEN 86400000000 WHEN 'w' THEN 604800000000 END
         * TRY_CAST(regexp_extract(interval, '^([0-9]+)[smhdw]$', 1) AS BIGINT) AS step FROM q WHERE open_time IS NOT NULL
), fp AS (
  SELECT file_name, lag(open_time) OVER (PARTITION BY file_name ORDER BY open_time) AS after, open_time AS before, step
  FROM ft
), fg AS (
  SELECT file_name, after, before,
         CAST(floor((epoch_us(before) - epoch_us(after)) / step) - 1 AS BIGINT) AS missing_candles
  FROM fp WHERE after IS NOT NULL AND step > 0 AND epoch_us(before) - epoch_us(after) > step
), fk AS (SELECT file_name, symbol, open_time, count(*) AS n FROM q GROUP BY ALL),
rep AS (
  SELECT file_name AS file, count(*) AS rows, min(open_time) AS start, max(open_time) AS "end",
         (SELECT CAST(sum(n - 1) AS BIGINT) FROM fk WHERE fk.file_name = q.file_name) AS duplicates,
         CAST(sum(missing_cells) AS BIGINT) AS missing_values,
         CAST(sum(parse_errors) AS BIGINT) AS numeric_parse_errors,
         count(*) FILTER (WHERE negative) AS negative_rows,
         count(*) FILTER (WHERE invalid) AS invalid_ohlc_rows
  FROM q GROUP BY file_name
)
SELECT file, rows, start, "end",
       duplicates + missing_values + numeric_parse_errors + negative_rows + invalid_ohlc_rows AS critical,
       (SELECT count(*) FROM fg WHERE fg.file_name = rep.file) AS gap_count,
       coalesce((SELECT CAST(sum(missing_candles) AS BIGINT) FROM fg WHERE fg.file_name = rep.file), 0) AS missing_candles,
       duplicates + missing_values + numeric_parse_errors + negative_rows + invalid_ohlc_rows = 0 AS passed
FROM rep WHERE ends_with(file, '_30m.parquet')
