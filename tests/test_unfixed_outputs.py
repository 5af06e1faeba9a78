"""Jobs whose output is not fixed by SQL, checked against brute force in pandas."""

import math
import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candleworks.operators import resample, risk
from candleworks.plans import analysis
from candleworks.plans.reference import reference_sql
from candleworks.streaming import jobs as streaming
from compare import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_weekday_pivot_has_seven_rows_monday_first(spark, folder):
    pivot = analysis.weekday_return_pivot(spark, folder).toPandas()
    assert list(pivot.weekday) == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    metrics = duckdb_rows(folder, reference_sql("intraday_metrics"))
    metrics["wd"] = pd.to_datetime(metrics.d).dt.weekday
    want = metrics.groupby(["wd", "symbol"]).intraday_return.mean()
    for (wd, symbol), value in want.items():
        assert math.isclose(pivot.loc[pivot.weekday_index == wd, symbol].iloc[0], value, rel_tol=1e-9)


def test_wide_closes_match_the_long_table(spark, folder):
    wide = analysis.align_closes_wide(spark, folder).toPandas().set_index("d")
    long = duckdb_rows(folder, reference_sql("align_closes"))
    assert len(wide) == long.d.nunique()
    for row in long.itertuples():
        assert wide.loc[row.d.date() if hasattr(row.d, "date") else row.d, row.symbol] == row.close


def test_notebook_job_writes_every_table(spark, folder, scratch):
    summary = {r.table: r.rows for r in analysis.notebook_market_analysis(spark, folder, f"{scratch}/nb").collect()}
    assert summary["risk_summary"] == 2
    assert summary["weekday_return_pivot"] == 7
    assert summary["return_histogram"] == 110


def test_stream_fact_upsert_equals_a_batch_upsert(spark, folder, scratch):
    from candleworks.operators import warehouse
    from candleworks.operators.quality import invalid_ohlc_flag, negative_flag
    from candleworks.sources.candle_files import read_candle_files
    from candleworks.sources.tables import read_table

    streamed = streaming.stream_fact_upsert(spark, folder, f"{scratch}/s")
    rows = read_candle_files(read_table(spark, folder, "candles")).filter(~negative_flag() & ~invalid_ohlc_flag())
    updates = warehouse.build_fact_ohlcv(rows, read_table(spark, folder, "dim_symbol"))
    batch = warehouse.upsert_fact_ohlcv(read_table(spark, folder, "fact_ohlcv"), updates)
    cols = batch.columns
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())


closes = st.lists(st.floats(min_value=0.5, max_value=500, allow_nan=False), min_size=2, max_size=40)


@settings(max_examples=10, deadline=None)
@given(a=closes, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_risk_properties(spark, a, seed, parts):
    rows = [("S", pd.Timestamp("2024-01-01") + pd.Timedelta(days=i), c) for i, c in enumerate(a)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["symbol", "d", "close"]).sample(frac=1, random_state=seed))
    df = df.withColumn("d", F.to_date("d")).repartition(parts)
    aligned = risk.align_closes(df)
    summary = risk.risk_summary(aligned).first()
    returns = risk.log_returns(aligned)
    total = returns.agg(F.sum("log_return")).first()[0]
    assert math.isclose(total, math.log(summary.ending_price_index), rel_tol=1e-9, abs_tol=1e-9)
    hist = risk.return_histogram(returns).agg(F.sum("returns")).first()[0]
    assert hist == len(a) - 1


@settings(max_examples=5, deadline=None)
@given(parts=st.integers(1, 6), seed=st.integers(0, 100))
def test_daily_close_ignores_row_order_and_partitioning(spark, data_root, parts, seed):
    from candleworks.plans.inputs import candles_of

    folder = os.path.join(data_root, "odd")
    base = resample.daily_close(candles_of(spark, folder))
    shuffled = candles_of(spark, folder).orderBy(F.rand(seed)).repartition(parts)
    assert sorted(resample.daily_close(shuffled).collect()) == sorted(base.collect())
