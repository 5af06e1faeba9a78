-- Rows beyond the first per (symbol, open_time), null times counting as one value.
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
k AS (SELECT symbol, open_time, count(*) AS n FROM q GROUP BY symbol, open_time)
SELECT symbol, CAST(sum(n - 1) AS BIGINT) AS duplicates FROM k GROUP BY symbol
