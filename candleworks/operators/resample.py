"""Resampling candles: daily bars, daily closes, coarser intervals and the warehouse rollup.

First and last values per bucket are taken with ``min`` / ``max`` over a
``(time, value)`` struct, which picks the earliest or latest row and breaks
ties on the value itself, so repeated or corrected rows give the same answer
whatever order they arrive in.  Each resampler is a single grouped aggregate:
one shuffle, with partial aggregation before it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import floor_to_step, interval_micros, season_id
from candleworks.schemas import PRICE_DECIMAL, VOLUME_DECIMAL


def first_value(value: str, time: str = "open_time") -> Column:
    """Value of the earliest row where it is not NULL; ties go to the largest value."""
    v = F.col(value)
    pick = F.min(F.when(v.isNotNull(), F.struct(F.col(time).alias("t"), (-v).alias("v"))))
    return -pick["v"]


def last_value(value: str, time: str = "open_time") -> Column:
    """Value of the latest row where it is not NULL; ties go to the largest value."""
    v = F.col(value)
    pick = F.max(F.when(v.isNotNull(), F.struct(F.col(time).alias("t"), v.alias("v"))))
    return pick["v"]


def daily_close(candles: DataFrame) -> DataFrame:
    """Last non-null close per symbol and UTC day.

    ``candles`` is the normalized candle table (see
    :func:`candleworks.sources.candle_files.read_candle_files`).
    """
    rows = candles.filter(F.col("open_time").isNotNull() & F.col("close").isNotNull())
    return rows.groupBy("symbol", F.to_date("open_time").alias("d")).agg(
        last_value("close").alias("close")
    )


def resample_daily_ohlc(candles: DataFrame) -> DataFrame:
    """Daily open, high, low and close per symbol, in floating point.

    A symbol-day is kept only when all four results are non-null.
    """
    rows = candles.filter(F.col("open_time").isNotNull())
    bars = rows.groupBy("symbol", F.to_date("open_time").alias("d")).agg(
        first_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close").alias("close"),
    )
    return bars.dropna(subset=["open", "high", "low", "close"])


def resample_to_interval(candles: DataFrame, target: str = "1m") -> DataFrame:
    """Roll candles up to a coarser interval, one bar per symbol and bucket.

    ``bucket`` is ``open_time`` floored to a multiple of the target length
    since 1970-01-01.  Sums skip NULLs and are NULL when every value is NULL;
    ``candles`` counts rows, repeated rows included.
    """
    step = interval_micros(target)
    rows = candles.filter(F.col("open_time").isNotNull()).withColumn(
        "bucket", floor_to_step("open_time", step)
    )
    return rows.groupBy("symbol", "bucket").agg(
        first_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_asset_volume").alias("quote_asset_volume"),
        F.sum("num_trades").cast("long").alias("num_trades"),
        F.sum("taker_buy_base").alias("taker_buy_base"),
        F.sum("taker_buy_quote").alias("taker_buy_quote"),
        F.count(F.lit(1)).alias("candles"),
    )


def rollup_daily(
    fact: DataFrame, dim_datetime: DataFrame, dim_date: DataFrame, interval: str = "30m"
) -> DataFrame:
    """Roll the intraday fact up to one daily bar per symbol and date, with its season.

    ``(symbol_id, datetime_id)`` is unique within one interval, so first and
    last rows need no tie-break and ``min_by`` / ``max_by`` keep the aggregate
    hash-based.  Sums stay exact in decimal.  The month is part of the
    grouping because it depends on the date alone.
    """
    intraday = fact.filter(F.col("interval") == interval).select(
        "symbol_id", "datetime_id", "open", "high", "low", "close", "volume", "quote_asset_volume"
    )
    times = dim_datetime.select("datetime_id", "date_id")
    dates = dim_date.select("date_id", "month")
    rows = intraday.join(times, "datetime_id").join(dates, "date_id")
    daily = rows.groupBy("symbol_id", "date_id", "month").agg(
        F.min_by("open", "datetime_id").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "datetime_id").alias("close"),
        F.sum("volume").cast(VOLUME_DECIMAL).alias("volume"),
        F.sum("quote_asset_volume").cast(VOLUME_DECIMAL).alias("quote_asset_volume"),
    )
    return daily.select(
        F.col("symbol_id").cast("long"),
        F.col("date_id").cast("long"),
        F.col("open").cast(PRICE_DECIMAL),
        F.col("high").cast(PRICE_DECIMAL),
        F.col("low").cast(PRICE_DECIMAL),
        F.col("close").cast(PRICE_DECIMAL),
        "volume",
        "quote_asset_volume",
        season_id("month").alias("season_id"),
    )


def daily_bars(candles: DataFrame) -> DataFrame:
    """Daily open, high, low and close per symbol without dropping incomplete days.

    One aggregate serves both :func:`daily_close` (days with a close) and
    :func:`resample_daily_ohlc` (days with all four prices).
    """
    rows = candles.filter(F.col("open_time").isNotNull())
    return rows.groupBy("symbol", F.to_date("open_time").alias("d")).agg(
        first_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close").alias("close"),
    )
