"""Physical plans: no Python evaluation, pruned scans, pushed filters."""

import os

import pytest

from candleworks.plans import analysis, dashboard, quality, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analysis.daily_close,
        analysis.resample_daily_ohlc,
        analysis.resample_candles_to_interval,
        quality.quality_report,
        quality.find_gaps,
        quality.enforce_quality_gate,
        warehouse.build_fact_ohlcv,
        warehouse.rollup_daily,
        dashboard.dashboard_daily_metrics,
    ],
)
def test_no_python_in_the_plan(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_candle_scan_reads_only_the_needed_columns(spark, data_root):
    text = plan_text(analysis.daily_close(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "volume" not in scan and "taker_buy_base" not in scan
    assert "EndsWith(file_name" in scan


def test_daily_star_broadcasts_only_the_season_dimension(spark, data_root):
    df = warehouse.daily_star(spark, os.path.join(data_root, "sf0.001"))
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("strategy=broadcast") <= 1


@pytest.mark.parametrize("job", [analysis.resample_candles_to_interval, quality.find_gaps, warehouse.build_dim_datetime])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    utc = sorted(job(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
