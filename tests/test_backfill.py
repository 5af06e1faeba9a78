"""Backfills: planned windows, retries, resumed runs and the merge into existing datasets."""

import datetime as dt

from pyspark.sql import functions as F

from candleworks.plans import acquisition
from candleworks.schemas import CANDLE_SCHEMA
from candleworks.sources import kline_pages
from fixtures import candle_row

DAY = 86_400_000
START = 1_735_689_600_000  # 2025-01-01
TIME = dt.datetime(2025, 1, 1)


def page(*opens, price="1"):
    """A made-up page of hourly candles."""
    return "[" + ",".join(f'[{t},"{price}","2","{price}","2","5",{t + 3_599_999},"8",3,"1","2","0"]' for t in opens) + "]"


def answer(page_id, symbol, start, status, minute=0, body="[]", interval="1h"):
    return (page_id, symbol, interval, start, start + DAY - 1, 24, status, TIME + dt.timedelta(minutes=minute), body)


def windows(spark, *series):
    table = spark.createDataFrame(series, "symbol string, interval string")
    return kline_pages.plan_windows(table, "2025-01-01", "2025-01-03", page_size=24)


def test_windows_cover_the_range_once_per_series(spark):
    rows = windows(spark, (" aaausdt", "1h"), ("AAAUSDT", "1h"), ("AAAUSDT", "4h"), (None, "1h"), ("BBBUSDT", "odd")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("AAAUSDT", "1h", START, START + DAY - 1),
        ("AAAUSDT", "1h", START + DAY, START + 2 * DAY - 1),
        ("AAAUSDT", "4h", START, START + 2 * DAY - 1),
    ]


def test_retries_are_the_windows_without_a_good_page(spark):
    pages = [
        answer(1, "aaausdt ", START, 200),
        answer(2, "AAAUSDT", START, 500, minute=5),  # a later failure does not undo a good page
        answer(3, "AAAUSDT", START + DAY, 429, minute=1),
        answer(4, "AAAUSDT", START + DAY, 500, minute=1),
    ]
    retries = kline_pages.plan_retry_requests(
        windows(spark, ("AAAUSDT", "1h"), ("BBBUSDT", "1h")), spark.createDataFrame(pages, acquisition.LANDED_PAGE)
    )
    assert sorted(tuple(r) for r in retries.collect()) == [
        ("AAAUSDT", "1h", START + DAY, START + 2 * DAY - 1, 2, 500),
        ("BBBUSDT", "1h", START, START + DAY - 1, 0, None),
        ("BBBUSDT", "1h", START + DAY, START + 2 * DAY - 1, 0, None),
    ]


def test_a_second_run_asks_only_for_missing_windows(spark, scratch):
    planned = windows(spark, ("AAAUSDT", "1h"), ("BBBUSDT", "1h"), ("CCCUSDT", "1h"))
    good = [
        answer(1, "AAAUSDT", START, 200, body=page(START)),
        answer(2, "AAAUSDT", START + DAY, 200),
        answer(3, "BBBUSDT", START, 200, body=page(START)),
        answer(5, "CCCUSDT", START, 200, body=page(START, START)),
        answer(6, "CCCUSDT", START + DAY, 200),
    ]
    late = [answer(4, "BBBUSDT", START + DAY, 200, body=page(START + DAY))]
    asked = []

    def api(answers):
        table = spark.createDataFrame(answers, acquisition.LANDED_PAGE)

        def fetch(requests):
            asked.extend((r.symbol, r.page_start_ms) for r in requests.collect())
            key = requests.select("symbol", "interval", F.col("page_start_ms").alias("start_ms"))
            return table.join(key, ["symbol", "interval", "start_ms"], "left_semi")

        return fetch

    first = acquisition.run_backfill(planned, api(good), scratch).collect()
    assert [(r.symbol, r.open_time) for r in first] == [("aaausdt", TIME)] and len(asked) == len(set(asked)) == 6
    report = spark.read.parquet(f"{scratch}/series-*/series_report.parquet").collect()
    assert {r.symbol: r.reasons for r in report} == {"AAAUSDT": [], "BBBUSDT": ["missing_page"], "CCCUSDT": ["duplicate_key"]}
    asked.clear()
    second = acquisition.run_backfill(planned, api(good + late), scratch).collect()
    assert asked == [("BBBUSDT", START + DAY)]
    assert sorted((r.symbol, r.open_time.day) for r in second) == [("aaausdt", 1), ("bbbusdt", 1), ("bbbusdt", 2)]


def test_fetched_candles_replace_equal_times_and_leave_the_rest(spark, scratch):
    hour, name = dt.timedelta(hours=1), "aaausdt_1h.parquet"
    rows = [
        candle_row("AAAUSDT", TIME, 7, 7, 7, 7, 7, 7, name),
        candle_row("AAAUSDT", TIME, 7, 7, 7, 7, 7, 7, name),
        candle_row("aaausdt", TIME - hour, 6, 6, 6, float("nan"), 6, 6, name),
        candle_row("aaausdt", None, 5, 5, 5, 5, 5, 5, name),
        candle_row("bbbusdt", TIME, 4, 4, 4, 4, 4, 4, "bbbusdt_1h.parquet"),
    ]
    spark.createDataFrame(rows, CANDLE_SCHEMA).write.parquet(f"{scratch}/in/candles.parquet")
    pages = [
        answer(1, "AaaUsdt", START, 200, body=page(START, START + 3_600_000)),
        answer(2, "BBBUSDT", START, 200, body=page(START, price="-1")),
        answer(3, "CCCUSDT", START, 200, body=page(START)),
    ]
    spark.createDataFrame(pages, acquisition.LANDED_PAGE).write.parquet(f"{scratch}/in/kline_pages.parquet")
    for _ in range(2):
        merged = acquisition.update_candle_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
        assert sorted((r.symbol, str(r.open_time), r.open) for r in merged) == [
            ("aaausdt", "2024-12-31 23:00:00", 6.0),
            ("aaausdt", "2025-01-01 00:00:00", 1.0),
            ("aaausdt", "2025-01-01 01:00:00", 1.0),
            ("aaausdt", "None", 5.0),
            ("bbbusdt", "2025-01-01 00:00:00", 4.0),
            ("cccusdt", "2025-01-01 00:00:00", 1.0),
        ]
