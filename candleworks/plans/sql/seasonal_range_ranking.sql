-- Mean daily range by season and symbol, seasons ranked by their pooled range.
WITH star AS (
  SELECT f.daily_id, f.symbol_id, f.date_id, dd.d, dd.year, dd.month, dd.day, dd.weekday, dd.week_of_year,
         s.symbol, s.base_asset, s.quote_asset, s.exchange, f.season_id, se.season_name,
         f.open, f.high, f.low, f.close, f.volume, f.quote_asset_volume,
         CASE WHEN f.open = 0 THEN NULL ELSE CAST(f.close - f.open AS DOUBLE) / CAST(f.open AS DOUBLE) END AS intraday_return,
         CASE WHEN f.open = 0 THEN NULL ELSE CAST(f.high - f.low AS DOUBLE) / CAST(f.open AS DOUBLE) END AS daily_range
  FROM fact_ohlcv_daily f JOIN dim_date dd USING (date_id) JOIN dim_symbol s USING (symbol_id)
       LEFT JOIN dim_season se USING (season_id)
),
s AS (SELECT * FROM star WHERE season_name IS NOT NULL),
ps AS (SELECT season_name, symbol, avg(daily_range) AS mean_daily_range FROM s GROUP BY ALL),
pool AS (SELECT season_name, avg(daily_range) AS pooled_range FROM s GROUP BY season_name),
rk AS (SELECT season_name, pooled_range, CAST(dense_rank() OVER (ORDER BY pooled_range DESC NULLS LAST) AS INTEGER) AS season_rank FROM pool)
SELECT ps.season_name, ps.symbol, ps.mean_daily_range, rk.pooled_range, rk.season_rank
FROM ps JOIN rk USING (season_name)
