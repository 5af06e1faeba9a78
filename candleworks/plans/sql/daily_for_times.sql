-- Daily rows of the dates holding an intraday time from 2023-02-06 04:30 up to 12:00.
SELECT * FROM fact_ohlcv_daily
WHERE date_id IN (SELECT date_id FROM dim_datetime
                  WHERE dt >= TIMESTAMP '2023-02-06 04:30:00' AND dt < TIMESTAMP '2023-02-06 12:00:00')
