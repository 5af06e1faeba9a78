"""Dashboard reports over the star schema's daily fact.

Each chart of the dashboard is expressed as the table it displays.  All
reports start from :func:`candleworks.operators.warehouse.daily_star` and
differ only in grouping, so they share one helper.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import ratio


def with_intraday_return(star: DataFrame) -> DataFrame:
    """Add intraday return and daily range in double, NULL when open is zero."""
    return star.withColumns(
        {
            "intraday_return": ratio(F.col("close") - F.col("open"), "open"),
            "daily_range": ratio(F.col("high") - F.col("low"), "open"),
        }
    )


def daily_close_trend(star: DataFrame) -> DataFrame:
    """Sum of close by date and symbol (the close itself at the fact's grain)."""
    return star.groupBy("d", "symbol").agg(F.sum("close").alias("close_total"))


def daily_volume_trend(star: DataFrame) -> DataFrame:
    """Sum of quote-asset volume by date and symbol."""
    return star.groupBy("d", "symbol").agg(F.sum("quote_asset_volume").alias("quote_volume"))


def _risk_return_by(star: DataFrame, key: str) -> DataFrame:
    rows = with_intraday_return(star)
    return rows.groupBy("symbol", key).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("intraday_return").alias("mean_intraday_return"),
        F.stddev_samp("intraday_return").alias("std_intraday_return"),
    )


def monthly_risk_return(star: DataFrame) -> DataFrame:
    """Mean and sample deviation of intraday return by symbol and month, years pooled."""
    return _risk_return_by(star, "month").select(
        "symbol", F.col("month").cast("int"), "days", "mean_intraday_return", "std_intraday_return"
    )


def weekday_risk_return(star: DataFrame) -> DataFrame:
    """Mean and sample deviation of intraday return by symbol and weekday (0 Monday)."""
    return _risk_return_by(star, "weekday").select(
        "symbol", F.col("weekday").cast("int"), "days", "mean_intraday_return", "std_intraday_return"
    )


def seasonal_avg_return(star: DataFrame) -> DataFrame:
    """Mean intraday return by season and symbol; rows without a season form their own group."""
    rows = with_intraday_return(star)
    return rows.groupBy("season_name", "symbol").agg(
        F.avg("intraday_return").alias("mean_intraday_return")
    )


def seasonal_range_ranking(star: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Mean daily range by season and symbol, seasons ranked by their pooled range.

    The pooled range weighs every day of the chosen symbols equally.  The
    ranking window spans at most four seasons.
    """
    rows = with_intraday_return(star).filter(F.col("season_name").isNotNull())
    if symbols is not None:
        rows = rows.filter(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    per_symbol = rows.groupBy("season_name", "symbol").agg(
        F.avg("daily_range").alias("mean_daily_range"),
        F.sum("daily_range").alias("range_sum"),
        F.count("daily_range").alias("range_n"),
    )
    season = Window.partitionBy("season_name")
    pooled = F.try_divide(F.sum("range_sum").over(season), F.sum("range_n").over(season))
    with_pool = per_symbol.withColumn("pooled_range", pooled)
    seasons = with_pool.select("season_name", "pooled_range").distinct()
    ranked = seasons.withColumn(
        "season_rank",
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("pooled_range"))).cast("int"),
    )
    return with_pool.join(ranked.drop("pooled_range"), "season_name").select(
        "season_name", "symbol", "mean_daily_range", "pooled_range", "season_rank"
    )


def dashboard_daily_metrics(star: DataFrame) -> DataFrame:
    """The dashboard's daily source: calendar and symbol attributes, return and range."""
    rows = with_intraday_return(star)
    return rows.select(
        "daily_id",
        "symbol",
        "d",
        F.col("month").cast("int"),
        F.col("weekday").cast("int"),
        "season_name",
        "close",
        "quote_asset_volume",
        "intraday_return",
        "daily_range",
    )
