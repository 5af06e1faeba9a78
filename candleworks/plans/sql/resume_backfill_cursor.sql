-- Where each symbol's stopped download resumes, from the landed status-200 pages.
WITH p AS (
  SELECT upper(trim(symbol)) AS symbol, interval, start_ms, from_json(body, '[["VARCHAR"]]') AS arr
  FROM kline_pages WHERE status = 200
), pp AS (
  SELECT symbol, interval, start_ms, coalesce(len(arr), 0) = 0 AS empty,
         list_max(list_transform(arr, lambda a: TRY_CAST(TRY_CAST(trim(a[1]) AS DOUBLE) AS BIGINT))) AS last_ms
  FROM p
), g AS (
  SELECT symbol, interval, max(last_ms) AS last_open_ms, min(start_ms) AS first_start, max(start_ms) FILTER (WHERE empty) AS last_empty
  FROM pp GROUP BY ALL
)
SELECT symbol, interval, last_open_ms, coalesce(last_open_ms + 1, first_start) AS next_start_ms,
       last_empty IS NOT NULL AND (last_open_ms IS NULL OR last_empty > last_open_ms) AS finished
FROM g
