-- Violations of every key, not-null and foreign-key constraint of the warehouse.
SELECT 'dim_symbol.pk' AS constraint_name, coalesce(sum(n - 1), 0)::BIGINT AS violations FROM (SELECT count(*) n FROM dim_symbol WHERE symbol_id IS NOT NULL GROUP BY symbol_id)
UNION ALL SELECT 'dim_date.pk', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id)
UNION ALL SELECT 'dim_datetime.pk', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_datetime WHERE datetime_id IS NOT NULL GROUP BY datetime_id)
UNION ALL SELECT 'dim_season.pk', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_season WHERE season_id IS NOT NULL GROUP BY season_id)
UNION ALL SELECT 'fact_ohlcv.pk', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM fact_ohlcv WHERE ohlcv_id IS NOT NULL GROUP BY ohlcv_id)
UNION ALL SELECT 'fact_ohlcv_daily.pk', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM fact_ohlcv_daily WHERE daily_id IS NOT NULL GROUP BY daily_id)
UNION ALL SELECT 'dim_symbol.unique.symbol', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_symbol WHERE symbol IS NOT NULL GROUP BY symbol)
UNION ALL SELECT 'dim_date.unique.d', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_date WHERE d IS NOT NULL GROUP BY d)
UNION ALL SELECT 'dim_datetime.unique.dt', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_datetime WHERE dt IS NOT NULL GROUP BY dt)
UNION ALL SELECT 'dim_season.unique.season_name', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM dim_season WHERE season_name IS NOT NULL GROUP BY season_name)
UNION ALL SELECT 'fact_ohlcv.unique.symbol_id,datetime_id,interval', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM fact_ohlcv WHERE symbol_id IS NOT NULL AND datetime_id IS NOT NULL AND interval IS NOT NULL GROUP BY symbol_id, datetime_id, interval)
UNION ALL SELECT 'fact_ohlcv_daily.unique.symbol_id,date_id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT count(*) n FROM fact_ohlcv_daily WHERE symbol_id IS NOT NULL AND date_id IS NOT NULL GROUP BY symbol_id, date_id)
UNION ALL SELECT 'dim_symbol.notnull', count(*) FILTER (WHERE symbol_id IS NULL OR symbol IS NULL OR base_asset IS NULL OR quote_asset IS NULL OR exchange IS NULL) FROM dim_symbol
UNION ALL SELECT 'dim_date.notnull', count(*) FILTER (WHERE date_id IS NULL OR d IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR weekday IS NULL OR week_of_year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_datetime.notnull', count(*) FILTER (WHERE datetime_id IS NULL OR dt IS NULL OR date_id IS NULL OR hour IS NULL OR minute IS NULL OR second IS NULL) FROM dim_datetime
UNION ALL SELECT 'dim_season.notnull', count(*) FILTER (WHERE season_id IS NULL OR season_name IS NULL) FROM dim_season
UNION ALL SELECT 'fact_ohlcv.notnull', count(*) FILTER (WHERE ohlcv_id IS NULL OR symbol_id IS NULL OR datetime_id IS NULL OR interval IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL OR quote_asset_volume IS NULL OR num_trades IS NULL OR taker_buy_base IS NULL OR taker_buy_quote IS NULL) FROM fact_ohlcv
UNION ALL SELECT 'fact_ohlcv_daily.notnull', count(*) FILTER (WHERE daily_id IS NULL OR symbol_id IS NULL OR date_id IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL OR quote_asset_volume IS NULL) FROM fact_ohlcv_daily
UNION ALL SELECT 'dim_datetime.fk.date_id', count(*) FROM dim_datetime WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
UNION ALL SELECT 'fact_ohlcv.fk.symbol_id', count(*) FROM fact_ohlcv WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT symbol_id FROM dim_symbol WHERE symbol_id IS NOT NULL)
UNION ALL SELECT 'fact_ohlcv.fk.datetime_id', count(*) FROM fact_ohlcv WHERE datetime_id IS NOT NULL AND datetime_id NOT IN (SELECT datetime_id FROM dim_datetime WHERE datetime_id IS NOT NULL)
UNION ALL SELECT 'fact_ohlcv_daily.fk.symbol_id', count(*) FROM fact_ohlcv_daily WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT symbol_id FROM dim_symbol WHERE symbol_id IS NOT NULL)
UNION ALL SELECT 'fact_ohlcv_daily.fk.date_id', count(*) FROM fact_ohlcv_daily WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
UNION ALL SELECT 'fact_ohlcv_daily.fk.season_id', count(*) FROM fact_ohlcv_daily WHERE season_id IS NOT NULL AND season_id NOT IN (SELECT season_id FROM dim_season WHERE season_id IS NOT NULL)
