-- The daily fact as written.
SELECT * FROM fact_ohlcv_daily
