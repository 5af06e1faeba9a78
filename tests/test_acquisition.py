"""Request planning, page fetching through an injected transport, and quality profiles."""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candleworks.operators import quality
from candleworks.sources import kline_pages
from candleworks.sources.candle_files import normalize_candles, scan_candle_directory
from fixtures import clean_candles, dirty_candles

STEP_MS = 30 * 60 * 1000


def fake_transport(symbol, interval, start_ms, end_ms, limit):
    """Serves made-up candles for every 30-minute step in [start_ms, end_ms]."""
    rows = []
    t = start_ms
    while t <= end_ms and len(rows) < limit:
        price = 100 + (t // STEP_MS) % 7
        rows.append([t, str(price), str(price + 1), str(price - 1), str(price), "2", t + STEP_MS - 1, "200", 3, "1", "100", "0"])
        t += STEP_MS
    return 200, json.dumps(rows)


def test_plan_covers_the_range_without_overlap(spark):
    symbols = spark.createDataFrame([(" aaausdt",), ("BBBUSDT",), ("AAAUSDT",)], "symbol string")
    plan = kline_pages.plan_kline_requests(symbols, "30m", "2023-01-01", "2023-01-03", page_size=10).collect()
    per_symbol = {}
    for r in plan:
        per_symbol.setdefault(r.symbol, []).append((r.page_start_ms, r.page_end_ms))
    assert set(per_symbol) == {"AAAUSDT", "BBBUSDT"}
    pages = sorted(per_symbol["AAAUSDT"])
    assert len(pages) == 10  # 96 candles in pages of 10
    for (s0, e0), (s1, _) in zip(pages, pages[1:]):
        assert e0 + 1 == s1
    assert pages[-1][1] == 1672704000000 - 1


def test_backfill_round_trip(spark):
    symbols = spark.createDataFrame([("AAAUSDT",), ("BBBUSDT",)], "symbol string")
    plan = kline_pages.plan_kline_requests(symbols, "30m", "2023-01-01", "2023-01-03", page_size=10)
    pages = kline_pages.backfill_klines(plan.repartition(3), fake_transport, page_size=10)
    pages = pages.cache()
    candles = kline_pages.decode_kline_pages(pages)
    assert candles.count() == 2 * 96
    assert candles.select("symbol", "open_time").distinct().count() == 2 * 96
    summary = {r.symbol: r for r in kline_pages.fetch_request_summary(pages).collect()}
    assert summary["AAAUSDT"].requests == 10 and summary["AAAUSDT"].candles == 96
    assert candles.filter(F.col("open").isNull()).count() == 0
    pages.unpersist()


def test_coerce_numeric_counts_and_strict_mode(spark):
    # Made-up text cells, some deliberately malformed.
    df = spark.createDataFrame([("1.5", " 2 ", "abc", "7"), ("NaN", "", None, "1e3")], "open string, high string, low string, num_trades string")
    out = quality.coerce_numeric(df, ["open", "high", "low", "num_trades"]).collect()
    assert [r.numeric_parse_errors for r in out] == [1, 3]
    assert out[0].high == 2.0 and out[1].num_trades == 1000
    with pytest.raises(quality.QualityError):
        quality.coerce_numeric(df, ["open", "low"], strict=True)


def test_quality_profiles(spark):
    assert quality.enforce_quality(clean_candles(spark), "ingest").count() == 2
    with pytest.raises(quality.QualityError, match="cccusdt_30m.parquet"):
        quality.enforce_quality(dirty_candles(spark), "ingest")
    with pytest.raises(quality.QualityError):
        quality.enforce_quality(normalize_candles(dirty_candles(spark)), "audit")
    fetched = normalize_candles(clean_candles(spark))
    assert quality.enforce_quality(fetched, "fetch").count() == 2


def test_request_summary_and_cursor_with_retries_and_errors(spark):
    # Made-up pages: a retried page, a rate-limited request, and a final empty page.
    body = json.dumps([[1000, "1", "2", "0.5", "1.5", "3", 1999, "4", 5, "1", "2", "0"]])
    later = json.dumps([[1000, "1", "2", "0.5", "1.5", "3", 1999, "4", 5, "1", "2", "0"], [2000, "1", "2", "0.5", "1.5", "3", 2999, "4", 5, "1", "2", "0"]])
    rows = [
        (1, "AAAUSDT", "30m", 0, 5000, 1000, 200, "2025-01-01 00:00:00", body),
        (2, "AAAUSDT", "30m", 0, 5000, 1000, 200, "2025-01-01 00:00:05", later),
        (3, "aaausdt", "30m", 2001, 5000, 1000, 429, "2025-01-01 00:00:06", '{"code": -1003}'),
        (4, "AAAUSDT", "30m", 2001, 5000, 1000, 200, "2025-01-01 00:00:07", "[]"),
        (5, "BBBUSDT", "30m", 0, 5000, 1000, 200, "2025-01-01 00:00:08", "[]"),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, symbol string, interval string, start_ms long, end_ms long, row_limit int, status int, fetched_at string, body string"
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    summary = {r.symbol: r for r in kline_pages.fetch_request_summary(pages).collect()}
    a = summary["AAAUSDT"]
    assert (a.requests, a.errors, a.retries, a.empty_pages, a.candles) == (4, 1, 1, 1, 2)
    cursor = {r.symbol: r for r in kline_pages.resume_backfill_cursor(pages).collect()}
    assert (cursor["AAAUSDT"].last_open_ms, cursor["AAAUSDT"].next_start_ms, cursor["AAAUSDT"].finished) == (2000, 2001, True)
    assert (cursor["BBBUSDT"].last_open_ms, cursor["BBBUSDT"].next_start_ms, cursor["BBBUSDT"].finished) == (None, 0, True)
    decoded = kline_pages.decode_kline_pages(pages)
    assert decoded.count() == 3
    latest = kline_pages.latest_pages(pages).select("page_id").collect()
    assert sorted(r.page_id for r in latest) == [2, 4, 5]


def test_scan_candle_directory_reads_one_interval(spark, scratch):
    for name in ["aaausdt_30m", "bbbusdt_30m", "zzzusdt_1s"]:
        clean_candles(spark).drop("file_name").limit(2).coalesce(1).write.parquet(f"{scratch}/files/{name}.parquet")
    got = scan_candle_directory(spark, f"{scratch}/files", "30m")
    names = {r.file_name for r in got.select("file_name").distinct().collect()}
    assert names == {"aaausdt_30m.parquet", "bbbusdt_30m.parquet"}
    assert got.count() == 4


def test_scan_reads_nanosecond_timestamps(spark, scratch):
    # A made-up candle file as pandas writes it, with nanosecond times.
    times = pd.to_datetime(["2023-02-06 04:30:00.123999", "2023-02-06 05:00:00.000000"])
    frame = pd.DataFrame(
        {"open_time": times, "open": [1.0, 2.0], "close_time": times + pd.Timedelta(minutes=30), "symbol": ["aaausdt"] * 2}
    )
    folder = f"{scratch}/ns"
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pandas(frame), f"{folder}/aaausdt_30m.parquet")
    got = scan_candle_directory(spark, folder, "30m", nanosecond_times=True).orderBy("open_time").collect()
    assert got[0].open_time == dt.datetime(2023, 2, 6, 4, 30, 0, 123999)
    assert got[0].file_name == "aaausdt_30m.parquet" and got[1].open == 2.0
