"""Reports and refreshes with answers worked out by hand (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from candleworks.operators import quality, risk
from candleworks.plans import acquisition
from candleworks.plans import warehouse as jobs
from candleworks.schemas import CANDLE_SCHEMA
from candleworks.sources.candle_files import normalize_candles
from candleworks.sources.loads import published_folders
from candleworks.streaming import jobs as streaming
from fixtures import candle_row, clean_candles
from test_jobs import empty_warehouse

T = dt.datetime


def day(n):
    return dt.date(2025, 1, n)


def closes(spark, **series):
    rows = [(symbol, day(n + 1), close) for symbol, prices in series.items() for n, close in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, d date, close double")


def test_drawdowns(spark):
    table = closes(
        spark,
        A=[10.0, 20.0, 20.0, 10.0, 15.0, 10.0, 20.0, 30.0],  # halved twice after a peak reached twice, then recovered
        B=[1.0, 2.0, 2.0, 3.0],
        C=[0.0, 8.0, float("nan"), 2.0, 4.0],  # never recovered; zero and NaN do not count
        D=[0.0, None],
    )
    found = {r["symbol"]: tuple(r)[1:] for r in risk.drawdown_summary(table).collect()}
    assert found == {
        "A": (0.5, day(2), day(4), day(7)),
        "B": (0.0, None, None, None),
        "C": (0.75, day(2), day(4), None),
    }


def test_correlations(spark):
    series = {"A": [1.0, 2.0, 3.0], "B": [2.0, 4.0, 6.0], "C": [3.0, 2.0, 1.0], "D": [5.0, 5.0, 5.0], "E": [1.0, float("inf"), float("nan")], "F": [float("nan")] * 3}
    returns = closes(spark, **series).withColumnRenamed("close", "log_return")
    found = {(r[0], r[1]): (r[2], r[3]) for r in risk.return_correlations(returns).collect()}
    assert len(found) == 10 and not any("F" in pair for pair in found)
    assert found["A", "B"] == (3, pytest.approx(1)) and found["A", "C"] == (3, pytest.approx(-1))
    assert found["A", "D"] == (3, None) and found["A", "E"] == (1, None)


def test_quality_of_a_symbol_pools_its_files(spark):
    rows = [
        candle_row("aaausdt", T(2025, 1, 1, 0, 0), 1, 2, 1, 1, 1, 1, "one_30m.parquet"),
        candle_row("AAAUSDT", T(2025, 1, 1, 0, 30), 1, 2, 1, 1, 1, 1, "two_30m.parquet"),
        candle_row("AAAUSDT", T(2025, 1, 1, 0, 30), 3, 2, 1, -1, 1, 1, "one_30m.parquet"),
        candle_row("AAAUSDT", T(2025, 1, 1, 2, 0), 1, 2, 1, float("nan"), 1, 1, "two_30m.parquet"),
        candle_row("AAAUSDT", None, 1, 2, 1, 1, 1, 1, "two_30m.parquet"),  # lacks its close time too
    ]
    report = quality.symbol_quality_report(normalize_candles(spark.createDataFrame(rows, CANDLE_SCHEMA), keep_ignore=True))
    assert [tuple(r) for r in report.collect()] == [
        ("AAAUSDT", 1, 3, 1, 1, 1, [(T(2025, 1, 1, 0, 30), T(2025, 1, 1, 2, 0), 2)])
    ]


def write_folder(spark, tables, folder):
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder


def test_changes_and_rejections_of_a_load(spark, scratch):
    bad = spark.createDataFrame([candle_row("dddusdt", T(2023, 3, 3), 10, 9, 8, 10, -1, 1)], CANDLE_SCHEMA)
    folder = write_folder(spark, {**empty_warehouse(spark), "candles": clean_candles(spark).unionByName(bad)}, f"{scratch}/in")

    def changes(target=None, folder=folder):
        return {(r[0], r[1].month): tuple(r)[2:] for r in jobs.load_change_summary(spark, folder, target).collect()}

    fresh = {("AAAUSDT", 2): (2, 0, 0), ("AAAUSDT", 3): (4, 0, 0), ("BBBUSDT", 2): (1, 0, 0), ("BBBUSDT", 3): (2, 0, 0)}
    assert changes() == fresh
    for _ in range(2):
        report = jobs.load_gate_report(spark, folder, f"{scratch}/w").collect()
        assert [tuple(r) for r in report] == [("dddusdt_30m.parquet", ["invalid_ohlc", "negative_value"])]
    assert changes(f"{scratch}/w") == {key: (0, 0, n[0]) for key, n in fresh.items()}
    fixed = spark.createDataFrame([candle_row("aaausdt", T(2023, 3, 3), 99, 121, 99, 120, 2, 220)], CANDLE_SCHEMA)
    later = write_folder(spark, {**empty_warehouse(spark), "candles": fixed}, f"{scratch}/later")
    assert changes(f"{scratch}/w", later) == {("AAAUSDT", 3): (0, 1, 0)}
    assert jobs.load_gate_report(spark, later, f"{scratch}/w").count() == 0


def test_pages_become_daily_bars_and_failing_series_change_nothing(spark, scratch):
    def candle(ms, close):
        return f'[{ms},"1","9","1","{close}","2",{ms + 1_799_999},"4",1,"1","2","0"]'

    start = 1_735_689_600_000  # 2025-01-01
    pages = [
        (1, "AAAUSDT", "30m", start, start, 1000, 200, T(2025, 1, 1), f"[{candle(start, 3)},{candle(start + 1_800_000, 5)}]"),
        (2, "BBBUSDT", "30m", start, start, 1000, 200, T(2025, 1, 1), f"[{candle(start, -3)}]"),
        (3, "CCCUSDT", "1h", start, start, 1000, 200, T(2025, 1, 1), f"[{candle(start, 3)}]"),
    ]
    tables = {**empty_warehouse(spark), "kline_pages": spark.createDataFrame(pages, acquisition.LANDED_PAGE)}
    folder = write_folder(spark, tables, f"{scratch}/in")
    for _ in range(2):
        bars = jobs.refresh_warehouse_from_pages(spark, folder, f"{scratch}/w").collect()
        assert [(r.symbol, r.d, r.open, r.close, r.volume, r.season_id) for r in bars] == [("AAAUSDT", day(1), 1, 5, 4, 1)]
    # All changed tables come from one load.
    assert len(set(published_folders(spark, f"{scratch}/w").values())) == 1


STREAMED = [
    candle_row("aaausdt", T(2025, 1, 1), 1, 9, 1, 2, 5, 5),
    candle_row("AAAUSDT", T(2025, 1, 1), 1, 9, 1, 3, 7, 5),  # the larger volume wins
    candle_row("newusdt", T(2025, 1, 1), 1, 9, 1, 4, 5, 5),
    candle_row("aaausdt", None, 1, 9, 1, 2, 5, 5),
    candle_row("aaausdt", T(2025, 1, 2), 1, 9, 1, float("inf"), 5, 5),
    candle_row("badusdt", T(2025, 1, 2), 1, 1e13, 1, 2, 5, 5),
    candle_row("aaausdt", T(2025, 1, 3), 1, 9, 1, 2, -5, 5),
]


@pytest.mark.parametrize("order", [1, -1])
def test_streamed_candles_do_not_depend_on_their_order(spark, scratch, order):
    tables = empty_warehouse(spark)
    symbols = spark.createDataFrame([(4, "AAAUSDT", "AAA", "USDT", "x", None)], tables["dim_symbol"].schema)
    one = Decimal(1)
    stored = [(8, 4, 20250101000000000, "30m", *[one] * 6, 1, one, one), (9, 4, 20240101000000000, "30m", *[one] * 6, 1, one, one)]
    fact = spark.createDataFrame(stored, tables["fact_ohlcv"].schema)
    for part, row in enumerate(STREAMED[::order]):
        # One file a batch, and a stop after the third.
        spark.createDataFrame([row], CANDLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        if part in (2, len(STREAMED) - 1):
            stream = spark.readStream.schema(CANDLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")
            sink = streaming.BestCandles(symbols, f"{scratch}/out")
            streaming.start_best_candles(stream, sink, f"{scratch}/checkpoint").awaitTermination()
    named = sink.merged_into(fact).join(sink.symbols(), "symbol_id").collect()
    assert sorted((r.symbol, r.datetime_id, r.close, r.volume) for r in named) == [
        ("AAAUSDT", 20240101000000000, 1, 1),
        ("AAAUSDT", 20250101000000000, 3, 7),
        ("NEWUSDT", 20250101000000000, 4, 5),
    ]
    assert {r.datetime_id: r.ohlcv_id for r in named if r.symbol == "AAAUSDT"} == {20250101000000000: 8, 20240101000000000: 9}
    assert len({r.ohlcv_id for r in named}) == 3
    reasons = sorted(r["reasons"] for r in sink.rejected().collect())
    assert reasons == [["invalid_ohlc", "missing_value"], ["missing_value"], ["negative_value"], ["too_large"]]
    # A batch that is repeated after a stop changes nothing.
    sink(spark.createDataFrame(STREAMED[::order][:1], CANDLE_SCHEMA), 0)
    assert sorted(r["reasons"] for r in sink.rejected().collect()) == reasons
    assert sink.merged_into(fact).count() == 3
