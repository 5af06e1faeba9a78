-- Every candle row with its interval and lower-case symbol, as written and read back.
SELECT regexp_extract(file_name, '_([^_/]*?)(\.parquet)?$', 1) AS interval, lower(trim(symbol)) AS symbol,
       open_time, open, high, low, close, volume, close_time, quote_asset_volume, num_trades, taker_buy_base, taker_buy_quote
FROM candles
