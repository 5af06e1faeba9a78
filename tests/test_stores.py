"""Candle datasets and the jobs that write them: nothing is lost, reruns work."""

import datetime as dt

from pyspark.sql import functions as F

from candleworks.operators import calendar, risk, warehouse
from candleworks.plans import acquisition
from candleworks.sources.candle_files import read_candle_datasets, write_candle_datasets

TIME = dt.datetime(2025, 1, 1)
BODY = ["open_time", "close"]


def candles(spark, *groups):
    rows = [(i, s, TIME, float(n)) for n, (i, s) in enumerate(groups)]
    return spark.createDataFrame(rows, "interval string, symbol string, open_time timestamp_ntz, close double")


def test_a_write_of_daily_candles_only_reads_back(spark, scratch):
    write_candle_datasets(candles(spark, ("1d", "aaausdt")), scratch)
    write_candle_datasets(candles(spark, ("30m", "aaausdt")), scratch)
    assert {(r["interval"], r["symbol"]) for r in read_candle_datasets(spark, scratch, BODY).collect()} == {("1d", "aaausdt"), ("30m", "aaausdt")}


def test_blank_and_missing_groups_survive_a_write(spark, scratch):
    groups = [("30m", "aaausdt"), ("30m", ""), ("", "aaausdt"), (None, "aaausdt"), ("30m", None)]
    write_candle_datasets(candles(spark, *groups), scratch)
    write_candle_datasets(candles(spark, ("30m", "")), scratch)
    rows = [(r["interval"], r["symbol"]) for r in read_candle_datasets(spark, scratch, BODY).collect()]
    assert sorted(rows, key=str) == sorted(groups, key=str)


def test_fetching_twice_replaces_the_data_and_reports_series_that_only_failed(spark, scratch):
    # Made-up replies: one good page, and one series whose only request was refused.
    body = '[[1735689600000,"1","2","1","2","5",1735691399999,"8",3,"1","2","0"]]'
    rows = [
        (1, "AAAUSDT", "30m", 1735689600000, 1735691399999, 1000, 200, TIME, body),
        (2, "BBBUSDT", "30m", 1735689600000, 1735691399999, 1000, 429, TIME, "{}"),
    ]
    spark.createDataFrame(
        rows,
        "page_id long, symbol string, interval string, start_ms long, end_ms long, row_limit int, status int,"
        " fetched_at timestamp_ntz, body string",
    ).write.parquet(f"{scratch}/in/kline_pages.parquet")
    spark.createDataFrame(
        # Made-up: the same time twice, once with a negative price, under a symbol typed by hand.
        [(3, " cccusdt", "1h", 1735689600000, 1735693199999, 1000, 200, TIME, body[:-1] + "," + body[1:].replace('"1"', '"-1"', 1))],
        spark.read.parquet(f"{scratch}/in/kline_pages.parquet").schema,
    ).write.parquet(f"{scratch}/in/backfill_pages.parquet")
    for _ in range(2):
        written = acquisition.fetch_candles(spark, f"{scratch}/in", target=f"{scratch}/out")
        assert [(r["symbol"], r["close"]) for r in written.collect()] == [("aaausdt", 2.0)]
    report = spark.read.parquet(f"{scratch}/out/series-*/series_report.parquet")
    assert {(r["symbol"], r["passed"]) for r in report.collect()} == {("AAAUSDT", True), ("BBBUSDT", False)}
    both = acquisition.fetch_candles_report(spark, f"{scratch}/in", target=f"{scratch}/report").collect()
    assert {r["symbol"]: r["reasons"] for r in both} == {
        "AAAUSDT": [],
        "BBBUSDT": ["no_candles"],
        "CCCUSDT": ["duplicate_key", "invalid_ohlc", "negative_value"],
    }


def test_times_in_one_millisecond_give_one_datetime(spark):
    target = spark.createDataFrame([(1, TIME)], "datetime_id long, dt timestamp_ntz")
    later = [TIME.replace(microsecond=m) for m in (1200, 1100)]
    rows = spark.createDataFrame([(2, t) for t in later], "datetime_id long, dt timestamp_ntz")
    merged = warehouse.insert_missing(target, rows, ["datetime_id"]).collect()
    assert sorted(tuple(r) for r in merged) == [(1, TIME), (2, later[1])]


def test_wide_tables_have_no_upper_limit_of_symbols(spark):
    bars = spark.range(5).select(
        F.concat(F.lit("S"), F.col("id")).alias("symbol"),
        F.lit(TIME.date()).alias("d"),
        F.col("id").cast("double").alias("close"),
        F.col("id").cast("double").alias("intraday_return"),
    )
    before = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", 3)
    try:
        assert tuple(risk.align_closes_wide(bars).first())[1:] == (0.0, 1.0, 2.0, 3.0, 4.0)
        assert len(calendar.weekday_return_pivot(bars).columns) == 7
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", before)
