-- Typed candle rows of status-200 pages, one per array, with unusable cells as NULL.
WITH e AS (
  SELECT page_id, lower(trim(symbol)) AS symbol, unnest(from_json(body, '[["VARCHAR"]]')) AS a,
         unnest(range(len(from_json(body, '[["VARCHAR"]]')))) AS pos
  FROM kline_pages WHERE status = 200
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, symbol,
       make_timestamp(CAST(CASE WHEN regexp_full_match(a[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[1]) AS DOUBLE)) THEN TRY_CAST(trim(a[1]) AS DOUBLE) END AS BIGINT) * 1000) AS open_time,
       CASE WHEN regexp_full_match(a[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[2]) AS DOUBLE)) THEN TRY_CAST(trim(a[2]) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(a[3], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[3]) AS DOUBLE)) THEN TRY_CAST(trim(a[3]) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(a[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[4]) AS DOUBLE)) THEN TRY_CAST(trim(a[4]) AS DOUBLE) END AS low, CASE WHEN regexp_full_match(a[5], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[5]) AS DOUBLE)) THEN TRY_CAST(trim(a[5]) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(a[6], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[6]) AS DOUBLE)) THEN TRY_CAST(trim(a[6]) AS DOUBLE) END AS volume,
       make_timestamp(CAST(CASE WHEN regexp_full_match(a[7], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[7]) AS DOUBLE)) THEN TRY_CAST(trim(a[7]) AS DOUBLE) END AS BIGINT) * 1000) AS close_time,
       CASE WHEN regexp_full_match(a[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[8]) AS DOUBLE)) THEN TRY_CAST(trim(a[8]) AS DOUBLE) END AS quote_asset_volume,
       CASE WHEN CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(a[9], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[9]) AS DOUBLE)) THEN TRY_CAST(trim(a[9]) AS DOUBLE) END AS BIGINT) END AS num_trades,
       CASE WHEN regexp_full_match(a[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[10]) AS DOUBLE)) THEN TRY_CAST(trim(a[10]) AS DOUBLE) END AS taker_buy_base, CASE WHEN regexp_full_match(a[11], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(a[11]) AS DOUBLE)) THEN TRY_CAST(trim(a[11]) AS DOUBLE) END AS taker_buy_quote, a[12] AS ignore
FROM e
