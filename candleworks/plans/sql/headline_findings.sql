-- Per symbol: growth and volatility ranks, widest-range season, best weekday, summer return.
WITH c AS (
  SELECT upper(trim(symbol)) AS symbol, open_time, CAST(open_time AS DATE) AS d,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM candles
  WHERE ends_with(file_name, '_30m.parquet') AND open_time IS NOT NULL
), o AS (
  SELECT symbol, d, open, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time, open DESC) AS rn
  FROM c WHERE open IS NOT NULL
), cl AS (
  SELECT symbol, d, close, row_number() OVER (PARTITION BY symbol, d ORDER BY open_time DESC, close DESC) AS rn
  FROM c WHERE close IS NOT NULL
), hl AS (SELECT symbol, d, max(high) AS high, min(low) AS low FROM c GROUP BY symbol, d),
daily AS (
  SELECT hl.symbol, hl.d, o.open, hl.high, hl.low, cl.close
  FROM hl JOIN o ON o.symbol = hl.symbol AND o.d = hl.d AND o.rn = 1
          JOIN cl ON cl.symbol = hl.symbol AND cl.d = hl.d AND cl.rn = 1
  WHERE hl.high IS NOT NULL AND hl.low IS NOT NULL
), m AS (
  SELECT symbol, d, open, high, low, close,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open END AS intraday_return,
         CASE WHEN open = 0 THEN NULL ELSE (high - low) / open END AS daily_range
  FROM daily
),
sea AS (
  SELECT symbol, CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, avg(intraday_return) AS mr, avg(daily_range) AS mdr
  FROM m GROUP BY ALL
), wide AS (
  SELECT symbol, season AS widest_range_season FROM (
    SELECT symbol, season, row_number() OVER (
      PARTITION BY symbol ORDER BY mdr DESC,
      CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END) AS rn
    FROM sea WHERE mdr IS NOT NULL) WHERE rn = 1
), wd AS (
  SELECT symbol, isodow(d) - 1 AS wd, avg(intraday_return) AS mr FROM m GROUP BY ALL
), best AS (
  SELECT symbol, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][wd + 1] AS best_weekday FROM (
    SELECT symbol, wd, row_number() OVER (PARTITION BY symbol ORDER BY mr DESC, wd) AS rn
    FROM wd WHERE mr IS NOT NULL) WHERE rn = 1
), c2 AS (
  SELECT symbol, open_time, close FROM c WHERE close IS NOT NULL
), r2 AS (
  SELECT symbol, CAST(open_time AS DATE) AS d, close,
         row_number() OVER (PARTITION BY symbol, CAST(open_time AS DATE) ORDER BY open_time DESC, close DESC) AS rn
  FROM c2
), dc AS (SELECT symbol, d, close FROM r2 WHERE rn = 1),
a AS (
  SELECT symbol, d, close FROM dc
  WHERE d IN (SELECT d FROM dc GROUP BY d HAVING count(*) = (SELECT count(DISTINCT symbol) FROM dc))
), lr AS (SELECT symbol, d, close, lag(close) OVER (PARTITION BY symbol ORDER BY d) AS prev FROM a),
ret AS (SELECT symbol, ln(close / prev) AS log_return FROM lr WHERE close > 0 AND prev > 0),
ends AS (
  SELECT symbol, CASE WHEN arg_min(close, d) = 0 THEN NULL ELSE arg_max(close, d) / arg_min(close, d) END AS epi
  FROM a GROUP BY symbol
), vol AS (SELECT symbol, stddev_samp(log_return) AS vol FROM ret GROUP BY symbol),
risk AS (SELECT ends.symbol, epi, vol FROM ends LEFT JOIN vol USING (symbol))
SELECT risk.symbol,
       epi AS ending_price_index,
       CAST(rank() OVER (ORDER BY epi DESC NULLS LAST) AS INTEGER) AS growth_rank,
       vol AS daily_volatility,
       CAST(rank() OVER (ORDER BY vol DESC NULLS LAST) AS INTEGER) AS volatility_rank,
       widest_range_season, best_weekday,
       (SELECT mr FROM sea WHERE sea.symbol = risk.symbol AND season = 'Summer') AS summer_mean_intraday_return
FROM risk LEFT JOIN wide USING (symbol) LEFT JOIN best USING (symbol)
