-- Requests, errors, retries, empty pages, candles and fetch times per symbol and interval.
WITH p AS (
  SELECT upper(trim(symbol)) AS symbol, interval, start_ms, status, fetched_at, page_id,
         coalesce(len(from_json(body, '[["VARCHAR"]]')), 0) AS size
  FROM kline_pages
), latest AS (
  SELECT symbol, interval, start_ms, size FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, interval, start_ms ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p WHERE status = 200) WHERE rn = 1
), ok AS (SELECT symbol, interval, start_ms, count(*) AS n FROM p WHERE status = 200 GROUP BY ALL)
SELECT symbol, interval, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS errors,
       coalesce((SELECT CAST(sum(n - 1) AS BIGINT) FROM ok WHERE ok.symbol = p.symbol AND ok.interval = p.interval), 0) AS retries,
       count(*) FILTER (WHERE status = 200 AND size = 0) AS empty_pages,
       coalesce((SELECT CAST(sum(size) AS BIGINT) FROM latest l WHERE l.symbol = p.symbol AND l.interval = p.interval), 0) AS candles,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM p GROUP BY symbol, interval
