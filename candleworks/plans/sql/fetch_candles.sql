-- Candles of every downloaded series that passes validation, from the latest fetch of each page.
WITH p AS (
  SELECT * FROM (
    SELECT *, upper(trim(symbol)) AS series,
           row_number() OVER (PARTITION BY upper(trim(symbol)), interval, start_ms ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM kline_pages WHERE status = 200) WHERE rn = 1
), e AS (SELECT series, interval, unnest(from_json(body, '[["VARCHAR"]]')) AS a FROM p),
d AS (
  SELECT series, interval,
         make_timestamp(CAST(CASE WHEN regexp_full_match(a[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[1]) AS DOUBLE)) THEN TRY_CAST(trim(a[1]) AS DOUBLE) END AS BIGINT) * 1000) AS open_time,
         CASE WHEN regexp_full_match(a[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[2]) AS DOUBLE)) THEN TRY_CAST(trim(a[2]) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(a[3], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[3]) AS DOUBLE)) THEN TRY_CAST(trim(a[3]) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(a[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[4]) AS DOUBLE)) THEN TRY_CAST(trim(a[4]) AS DOUBLE) END AS low, CASE WHEN regexp_full_match(a[5], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[5]) AS DOUBLE)) THEN TRY_CAST(trim(a[5]) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(a[6], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[6]) AS DOUBLE)) THEN TRY_CAST(trim(a[6]) AS DOUBLE) END AS volume,
         make_timestamp(CAST(CASE WHEN regexp_full_match(a[7], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[7]) AS DOUBLE)) THEN TRY_CAST(trim(a[7]) AS DOUBLE) END AS BIGINT) * 1000) AS close_time,
         CASE WHEN regexp_full_match(a[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[8]) AS DOUBLE)) THEN TRY_CAST(trim(a[8]) AS DOUBLE) END AS quote_asset_volume,
         CASE WHEN CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END AS BIGINT) END AS num_trades,
         CASE WHEN regexp_full_match(a[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[10]) AS DOUBLE)) THEN TRY_CAST(trim(a[10]) AS DOUBLE) END AS taker_buy_base, CASE WHEN regexp_full_match(a[11], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[11]) AS DOUBLE)) THEN TRY_CAST(trim(a[11]) AS DOUBLE) END AS taker_buy_quote, a[12] AS ignore
  FROM e
), k AS (
  SELECT series, interval, open_time, count(*) AS n,
         bool_or(open_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                 OR close_time IS NULL OR quote_asset_volume IS NULL OR num_trades IS NULL OR taker_buy_base IS NULL
                 OR taker_buy_quote IS NULL) AS missing,
         bool_or(coalesce(high < greatest(open, close, low), false) OR coalesce(low > least(open, close, high), false)) AS invalid,
         bool_or(coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false) OR coalesce(close < 0, false)
                 OR coalesce(volume < 0, false) OR coalesce(quote_asset_volume < 0, false) OR coalesce(num_trades < 0, false)
                 OR coalesce(taker_buy_base < 0, false) OR coalesce(taker_buy_quote < 0, false)) AS negative
  FROM d GROUP BY ALL
), good AS (
  SELECT series, interval FROM k GROUP BY series, interval
  HAVING NOT bool_or(n > 1) AND NOT bool_or(missing) AND NOT bool_or(invalid) AND NOT bool_or(negative)
)
SELECT lower(series) AS symbol, interval, open_time, open, high, low, close, volume, close_time, quote_asset_volume,
       num_trades, taker_buy_base, taker_buy_quote, ignore
FROM d WHERE (series, interval) IN (SELECT (series, interval) FROM good)
