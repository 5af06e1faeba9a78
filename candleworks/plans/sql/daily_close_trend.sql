-- Daily close per date and symbol.
WITH star AS (
  SELECT f.daily_id, f.symbol_id, f.date_id, dd.d, dd.year, dd.month, dd.day, dd.weekday, dd.week_of_year,
         s.symbol, s.base_asset, s.quote_asset, s.exchange, f.season_id, se.season_name,
         f.open, f.high, f.low, f.close, f.volume, f.quote_asset_volume,
         CASE WHEN f.open = 0 THEN NULL ELSE CAST(f.close - f.open AS DOUBLE) / CAST(f.open AS DOUBLE) END AS intraday_return,
         CASE WHEN f.open = 0 THEN NULL ELSE CAST(f.high - f.low AS DOUBLE) / CAST(f.open AS DOUBLE) END AS daily_range
  FROM fact_ohlcv_daily f JOIN dim_date dd USING (date_id) JOIN dim_symbol s USING (symbol_id)
       LEFT JOIN dim_season se USING (season_id)
)
SELECT d, symbol, CAST(sum(close) AS DECIMAL(28,6)) AS close_total FROM star GROUP BY d, symbol
