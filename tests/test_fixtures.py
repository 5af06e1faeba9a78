"""Known answers on small hand-built candle tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candleworks.operators import calendar, quality, resample, risk, warehouse
from candleworks.sources.candle_files import normalize_candles, read_candle_files
from fixtures import clean_candles, dirty_candles


def approx(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, abs_tol=tol)


@pytest.fixture()
def clean(spark):
    return read_candle_files(clean_candles(spark))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_daily_bars_and_metrics(clean):
    daily = by_key(risk.intraday_metrics(resample.resample_daily_ohlc(clean)), "symbol", "d")
    assert len(daily) == 7
    feb = daily[("AAAUSDT", dt.date(2023, 2, 28))]
    assert (feb.open, feb.high, feb.low, feb.close) == (100, 110, 90, 102)
    assert approx(feb.intraday_return, 0.02) and approx(feb.daily_range, 0.2)
    mar1 = daily[("AAAUSDT", dt.date(2023, 3, 1))]
    assert approx(mar1.intraday_return, 0.078431) and approx(mar1.daily_range, 0.176471)
    assert approx(daily[("BBBUSDT", dt.date(2023, 3, 3))].intraday_return, 0.5)


def test_alignment_drops_a_date_missing_for_one_symbol(clean):
    aligned = risk.align_closes(resample.daily_close(clean))
    dates = {r.d for r in aligned.collect()}
    assert dt.date(2023, 3, 2) not in dates and len(dates) == 3
    returns = by_key(risk.log_returns(aligned), "symbol", "d")
    assert approx(returns[("AAAUSDT", dt.date(2023, 3, 3))].log_return, math.log(121 / 110))
    assert approx(returns[("BBBUSDT", dt.date(2023, 3, 1))].log_return, -0.223144)
    index = by_key(risk.normalized_close(aligned), "symbol", "d")
    assert approx(index[("AAAUSDT", dt.date(2023, 3, 3))].price_index, 1.186275)


def test_risk_summary(clean):
    summary = by_key(risk.risk_summary(risk.align_closes(resample.daily_close(clean))), "symbol")
    a, b = summary[("AAAUSDT",)], summary[("BBBUSDT",)]
    assert approx(a.ending_price_index, 1.186275) and approx(a.mean_daily_log_return, 0.085409)
    assert approx(a.daily_volatility, 0.014003) and approx(a.annualized_volatility, 0.267519)
    assert approx(b.ending_price_index, 1.2) and approx(b.daily_volatility, 0.444493)
    assert approx(b.annualized_volatility, 8.492035)
    assert approx(b.worst_daily_log_return, -0.223144) and approx(b.best_daily_log_return, 0.405465)


def test_calendar_statistics(clean):
    metrics = risk.intraday_metrics(resample.resample_daily_ohlc(clean))
    seasonal = by_key(calendar.seasonal_risk_return(metrics), "symbol", "season")
    assert approx(seasonal[("AAAUSDT", "Spring")].mean_intraday_return, 0.066885)
    assert approx(seasonal[("AAAUSDT", "Spring")].mean_daily_range, 0.172292)
    assert approx(seasonal[("BBBUSDT", "Winter")].mean_daily_range, 0.3)
    cal = by_key(calendar.with_calendar(resample.resample_daily_ohlc(clean)), "symbol", "d")
    assert cal[("AAAUSDT", dt.date(2023, 3, 1))].weekday == "Wednesday"
    assert cal[("AAAUSDT", dt.date(2023, 2, 28))].season == "Winter"


def test_rolling_window_and_histogram(clean):
    returns = risk.log_returns(risk.align_closes(resample.daily_close(clean)))
    vol = by_key(risk.rolling_volatility(returns, window=2), "symbol", "d")
    assert vol[("AAAUSDT", dt.date(2023, 3, 1))].rolling_volatility is None
    assert approx(vol[("AAAUSDT", dt.date(2023, 3, 3))].rolling_volatility, 0.267519)
    hist = risk.return_histogram(returns).filter(F.col("returns") > 0)
    assert sorted((r.symbol, r.bin) for r in hist.collect()) == [
        ("AAAUSDT", 0),
        ("AAAUSDT", 54),
        ("BBBUSDT", 0),
        ("BBBUSDT", 54),
    ]


def test_gaps_of_the_clean_fixture(clean):
    gaps = quality.find_gaps(clean).collect()
    per_symbol = {}
    for g in gaps:
        per_symbol.setdefault(g.symbol, []).append(g.missing_candles)
    assert sorted(per_symbol["AAAUSDT"]) == [46, 47]
    assert sorted(per_symbol["BBBUSDT"]) == [47, 95]


def test_quality_report_of_the_dirty_fixture(spark):
    report = quality.quality_report(normalize_candles(dirty_candles(spark))).collect()[0]
    assert report.rows == 6 and report.duplicates == 1
    assert report.missing_values == 2 and report.numeric_parse_errors == 2
    assert report.negative_rows == 1 and report.invalid_ohlc_rows == 1
    assert [(g.after.hour, g.after.minute, g.missing_candles) for g in report.gaps] == [(4, 30, 14), (12, 30, 0)]
    gate = quality.enforce_quality_gate(dirty_candles(spark)).collect()[0]
    assert not gate.passed
    assert gate.reasons == ["duplicate_key", "invalid_ohlc", "missing_value", "negative_value"]


def test_calendar_ids(spark):
    dates = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    rows = {r.d: r for r in warehouse.date_rows(dates).collect()}
    assert (rows[dt.date(2023, 1, 1)].year, rows[dt.date(2023, 1, 1)].week_of_year) == (2023, 52)
    assert rows[dt.date(2023, 1, 1)].weekday == 6
    assert (rows[dt.date(2024, 12, 30)].week_of_year, rows[dt.date(2024, 12, 30)].weekday) == (1, 0)
    times = spark.createDataFrame([(dt.datetime(2023, 2, 6, 4, 30, 0, 123999),)], "dt timestamp_ntz")
    assert warehouse.datetime_rows(times).first().datetime_id == 20230206043000123


def test_symbol_split(spark):
    symbols = spark.createDataFrame([("BTCUSD",), ("BTCUSDT",)], "symbol string")
    base, quote = warehouse.split_symbol("symbol")
    got = {r.symbol: (r.b, r.q) for r in symbols.select("symbol", base.alias("b"), quote.alias("q")).collect()}
    assert got == {"BTCUSD": ("BT", "CUSD"), "BTCUSDT": ("BTC", "USDT")}
    base, quote = warehouse.split_symbol("symbol", ["USD", "USDT"])
    got = {r.symbol: (r.b, r.q) for r in symbols.select("symbol", base.alias("b"), quote.alias("q")).collect()}
    assert got == {"BTCUSD": ("BTC", "USD"), "BTCUSDT": ("BTC", "USDT")}


def test_zero_open_gives_null_ratios(spark):
    daily = spark.createDataFrame([("X", dt.date(2023, 1, 2), 0.0, 1.0, 0.0, 1.0)], "symbol string, d date, open double, high double, low double, close double")
    row = risk.intraday_metrics(daily).first()
    assert row.intraday_return is None and row.daily_range is None


def test_vwap(spark):
    from decimal import Decimal

    # The last three quotients lie just below a half at the 9th decimal.
    fact = spark.createDataFrame(
        [
            (1, Decimal("31"), Decimal("3")),
            (2, Decimal("0"), Decimal("0")),
            (3, Decimal("548.91247082"), Decimal("65.53327915")),
            (4, Decimal("506.40628929"), Decimal("66.67437331")),
            (5, Decimal("-271.90889091"), Decimal("79.66350419")),
        ],
        "ohlcv_id long, quote_asset_volume decimal(24,8), volume decimal(24,8)",
    )
    got = {r.ohlcv_id: r.vwap for r in warehouse.candle_vwap(fact).collect()}
    assert got == {
        1: Decimal("10.33333333"),
        2: None,
        3: Decimal("8.37608735"),
        4: Decimal("7.59521633"),
        5: Decimal("-3.41321780"),
    }


def test_reading_an_absent_interval_fails(spark):
    from candleworks.sources.candle_files import NoCandleFiles

    with pytest.raises(NoCandleFiles):
        read_candle_files(clean_candles(spark), "1h")


def test_an_empty_panel_when_histories_do_not_overlap(spark):
    import datetime as dt_

    closes = spark.createDataFrame(
        [("A", dt_.date(2024, 1, 1), 1.0), ("A", dt_.date(2024, 1, 2), 2.0), ("B", dt_.date(2024, 1, 3), 3.0)],
        "symbol string, d date, close double",
    )
    assert risk.align_closes(closes).count() == 0
    summary = risk.risk_summary(risk.align_closes(closes))
    assert summary.count() == 0
