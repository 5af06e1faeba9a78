"""Small hand-built candle tables with known answers (all values made up for the tests)."""

import datetime as dt

from candleworks.schemas import CANDLE_SCHEMA

T = dt.datetime

# symbol, open_time, open, high, low, close, volume, quote volume
CLEAN = [
    ("aaausdt", T(2023, 2, 28, 23, 0), 100, 110, 95, 105, 2, 210),
    ("aaausdt", T(2023, 2, 28, 23, 30), 105, 108, 90, 102, 3, 300),
    ("aaausdt", T(2023, 3, 1, 0, 0), 102, 102, 102, 102, 0, 0),
    ("aaausdt", T(2023, 3, 1, 0, 30), 103, 120, 103, 110, 4, 450),
    ("aaausdt", T(2023, 3, 2, 0, 0), 110, 111, 98, 99, 1, 100),
    ("aaausdt", T(2023, 3, 3, 0, 0), 99, 121, 99, 121, 2, 220),
    ("bbbusdt", T(2023, 2, 28, 0, 0), 10, 12, 9, 10, 3, 31),
    ("bbbusdt", T(2023, 3, 1, 0, 0), 10, 11, 8, 8, 5, 45),
    ("bbbusdt", T(2023, 3, 3, 0, 0), 8, 12, 8, 12, 2, 20),
]


def candle_row(symbol, open_time, o, h, lo, c, v, q, file_name=None, step=dt.timedelta(minutes=30)):
    return (
        file_name or f"{symbol}_30m.parquet",
        open_time,
        None if o is None else float(o),
        None if h is None else float(h),
        None if lo is None else float(lo),
        None if c is None else float(c),
        None if v is None else float(v),
        None if open_time is None else open_time + step - dt.timedelta(milliseconds=1),
        None if q is None else float(q),
        1,
        None if v is None else float(v) / 2,
        None if q is None else float(q) / 2,
        "0",
        symbol,
    )


def clean_candles(spark):
    return spark.createDataFrame([candle_row(*r) for r in CLEAN], CANDLE_SCHEMA)


def dirty_candles(spark):
    """One 30-minute file with a repeated key, a bad high, a negative volume, a null and a NaN."""
    nan = float("nan")
    rows = [
        candle_row("cccusdt", T(2023, 2, 6, 4, 0), 10, 11, 9, 10, 1, 1),
        candle_row("cccusdt", T(2023, 2, 6, 4, 0), 10, 11, 9, 10, 1, 1),
        candle_row("cccusdt", T(2023, 2, 6, 4, 30), 10, 9, 8, 10, 1, 1),
        candle_row("cccusdt", T(2023, 2, 6, 12, 0), 10, 11, 9, 10, -1, 1),
        candle_row("cccusdt", T(2023, 2, 6, 12, 30), None, 11, 9, 10, 1, 1),
        candle_row("cccusdt", T(2023, 2, 6, 13, 15), 10, 11, 9, nan, 1, 1),
    ]
    return spark.createDataFrame(rows, CANDLE_SCHEMA)
