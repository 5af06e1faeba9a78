-- Per status-200 page: candle arrays and market cells that are not finite decimal numbers.
WITH p AS (SELECT page_id, from_json(body, '[["VARCHAR"]]') AS arr FROM kline_pages WHERE status = 200),
cells AS (
  SELECT page_id, a[i] AS x
  FROM (SELECT page_id, unnest(arr) AS a FROM p), (SELECT unnest([2, 3, 4, 5, 6, 8, 9, 10, 11]) AS i)
)
SELECT p.page_id, CAST(coalesce(len(p.arr), 0) AS BIGINT) AS candles,
       coalesce((SELECT count(*) FILTER (WHERE x IS NULL OR NOT (regexp_full_match(x, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)))) FROM cells WHERE cells.page_id = p.page_id), 0) AS numeric_parse_errors
FROM p
