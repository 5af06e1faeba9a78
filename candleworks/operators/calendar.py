"""Calendar patterns of daily bars resampled from candle files.

These statistics pool all years (every December is Winter) and are computed
on unaligned daily bars, unlike the close-to-close risk measures.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import SEASON_NAMES, WEEKDAY_NAMES, season_name, weekday_name
from candleworks.operators.risk import all_symbols


def with_calendar(daily: DataFrame) -> DataFrame:
    """Add month number, English weekday name and season name to each daily bar."""
    return daily.select(
        "symbol",
        "d",
        F.month("d").alias("month"),
        weekday_name("d").alias("weekday"),
        season_name(F.month("d")).alias("season"),
    )


def seasonal_risk_return(metrics: DataFrame) -> DataFrame:
    """Mean intraday return and mean daily range by symbol and season."""
    return metrics.groupBy("symbol", season_name(F.month("d")).alias("season")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("intraday_return").alias("mean_intraday_return"),
        F.avg("daily_range").alias("mean_daily_range"),
    )


def _weekdays(spark) -> DataFrame:
    # Seven fixed rows; broadcasting them is always safe.
    rows = [(i, name) for i, name in enumerate(WEEKDAY_NAMES)]
    return F.broadcast(spark.createDataFrame(rows, "weekday_index int, weekday string"))


def weekday_return_pivot(metrics: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Mean intraday return with seven weekday rows, Monday first, one column per symbol.

    Weekdays without bars still get a row (with NULL means).  Pass
    ``symbols`` to fix the columns; otherwise every symbol has one.
    """
    by_day = metrics.withColumn("weekday_index", F.weekday("d")).groupBy("weekday_index")
    pivoted = by_day.pivot("symbol", symbols or all_symbols(metrics)).agg(F.avg("intraday_return"))
    out = _weekdays(metrics.sparkSession).join(pivoted, "weekday_index", "left")
    return out.orderBy("weekday_index")


def headline_findings(risk: DataFrame, seasonal: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per symbol: growth and volatility with ranks, widest-range season, best weekday, summer return.

    Ranks are descending with NULLs last; ties share the lower number.  The
    widest-range season breaks ties toward Winter, Spring, Summer, Fall and
    the best weekday toward Monday.  The ranking windows span one row per
    symbol.
    """
    ranked = risk.select(
        "symbol",
        "ending_price_index",
        F.rank().over(Window.orderBy(F.desc_nulls_last("ending_price_index"))).alias("growth_rank"),
        "daily_volatility",
        F.rank().over(Window.orderBy(F.desc_nulls_last("daily_volatility"))).alias("volatility_rank"),
    )
    season_order = F.array_position(F.array(*[F.lit(s) for s in SEASON_NAMES]), F.col("season"))
    widest = (
        seasonal.filter(F.col("mean_daily_range").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max(F.struct(F.col("mean_daily_range").alias("r"), (-season_order).alias("o"), F.col("season").alias("s")))["s"].alias(
                "widest_range_season"
            )
        )
    )
    by_weekday = (
        metrics.groupBy("symbol", F.weekday("d").alias("wd"))
        .agg(F.avg("intraday_return").alias("m"))
        .filter(F.col("m").isNotNull())
    )
    best = by_weekday.groupBy("symbol").agg(
        F.max(F.struct(F.col("m"), (-F.col("wd")).alias("o"), F.col("wd")))["wd"].alias("best_wd")
    )
    best = best.select(
        "symbol",
        F.element_at(F.array(*[F.lit(s) for s in WEEKDAY_NAMES]), F.col("best_wd") + 1).alias("best_weekday"),
    )
    summer = seasonal.filter(F.col("season") == "Summer").select(
        "symbol", F.col("mean_intraday_return").alias("summer_mean_intraday_return")
    )
    return (
        ranked.join(widest, "symbol", "left")
        .join(best, "symbol", "left")
        .join(summer, "symbol", "left")
        .select(
            "symbol",
            "ending_price_index",
            F.col("growth_rank").cast("int"),
            "daily_volatility",
            F.col("volatility_rank").cast("int"),
            "widest_range_season",
            "best_weekday",
            "summer_mean_intraday_return",
        )
    )
