"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from candleworks.plans import acquisition, analysis, dashboard, quality, warehouse
from candleworks.plans.reference import reference_names, reference_sql
from candleworks.streaming import jobs as streaming
from compare import differences, reference_rows, spark_rows

JOBS = {
    "read_candle_files": analysis.read_candle_files,
    "daily_close": analysis.daily_close,
    "align_closes": analysis.align_closes,
    "log_returns": analysis.log_returns,
    "normalized_close": analysis.normalized_close,
    "risk_summary": analysis.risk_summary,
    "rolling_volatility": analysis.rolling_volatility,
    "return_histogram": analysis.return_histogram,
    "resample_daily_ohlc": analysis.resample_daily_ohlc,
    "resample_candles_to_interval": analysis.resample_candles_to_interval,
    "intraday_metrics": analysis.intraday_metrics,
    "period_return": analysis.period_return,
    "with_calendar": analysis.with_calendar,
    "seasonal_risk_return": analysis.seasonal_risk_return,
    "headline_findings": analysis.headline_findings,
    "count_missing_values": quality.count_missing_values,
    "count_duplicate_keys": quality.count_duplicate_keys,
    "count_negative_rows": quality.count_negative_rows,
    "count_invalid_ohlc_rows": quality.count_invalid_ohlc_rows,
    "find_mixed_symbol_files": quality.find_mixed_symbol_files,
    "find_gaps": quality.find_gaps,
    "shared_gaps": quality.shared_gaps,
    "series_overview": quality.series_overview,
    "quality_report": quality.quality_report,
    "enforce_quality_gate": quality.enforce_quality_gate,
    "audit_candle_files": quality.audit_candle_files,
    "build_dim_symbol": warehouse.build_dim_symbol,
    "build_dim_date": warehouse.build_dim_date,
    "build_dim_datetime": warehouse.build_dim_datetime,
    "tag_season": warehouse.tag_season,
    "build_fact_ohlcv": warehouse.build_fact_ohlcv,
    "candle_vwap": warehouse.candle_vwap,
    "upsert_dim_symbol": warehouse.upsert_dim_symbol,
    "insert_missing_datetimes": warehouse.insert_missing_datetimes,
    "assign_surrogate_keys": warehouse.assign_surrogate_keys,
    "check_constraints": warehouse.check_constraints,
    "upsert_fact_ohlcv": warehouse.upsert_fact_ohlcv,
    "rollup_daily": warehouse.rollup_daily,
    "refresh_daily_fact": warehouse.refresh_daily_fact,
    "load_warehouse": warehouse.load_warehouse,
    "incremental_warehouse_load": warehouse.incremental_warehouse_load,
    "compare_daily_bars": warehouse.compare_daily_bars,
    "daily_star": warehouse.daily_star,
    "daily_for_times": warehouse.daily_for_times,
    "read_warehouse": warehouse.read_warehouse,
    "write_warehouse": warehouse.write_warehouse,
    "daily_close_trend": dashboard.daily_close_trend,
    "daily_volume_trend": dashboard.daily_volume_trend,
    "monthly_risk_return": dashboard.monthly_risk_return,
    "weekday_risk_return": dashboard.weekday_risk_return,
    "seasonal_avg_return": dashboard.seasonal_avg_return,
    "seasonal_range_ranking": dashboard.seasonal_range_ranking,
    "dashboard_daily_metrics": dashboard.dashboard_daily_metrics,
    "decode_kline_pages": acquisition.decode_kline_pages,
    "coerce_numeric_fields": acquisition.coerce_numeric_fields,
    "plan_kline_requests": acquisition.plan_kline_requests,
    "resume_backfill_cursor": acquisition.resume_backfill_cursor,
    "fetch_request_summary": acquisition.fetch_request_summary,
    "write_candle_files": acquisition.write_candle_files,
    "fetch_candles": acquisition.fetch_candles,
    "stream_daily_bars": streaming.stream_daily_bars,
    "stream_quality_counters": streaming.stream_quality_counters,
}


def test_every_reference_has_a_job():
    assert set(reference_names()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    df = JOBS[name](spark, folder)
    got = spark_rows(df)
    want = reference_rows(folder, reference_sql(name), df.columns)
    assert differences(got, want) == []
