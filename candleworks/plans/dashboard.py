"""Dashboard reports over the warehouse's daily fact and dimensions."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import reports, warehouse
from candleworks.sources.tables import read_table


def star(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fact joined with its date, season and symbol attributes."""
    return warehouse.daily_star(
        read_table(spark, folder, "fact_ohlcv_daily"),
        read_table(spark, folder, "dim_date"),
        read_table(spark, folder, "dim_season"),
        read_table(spark, folder, "dim_symbol"),
    )


def daily_close_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close per date and symbol."""
    return reports.daily_close_trend(star(spark, folder))


def daily_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quote-asset volume per date and symbol."""
    return reports.daily_volume_trend(star(spark, folder))


def monthly_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of intraday return by symbol and month."""
    return reports.monthly_risk_return(star(spark, folder))


def weekday_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of intraday return by symbol and weekday."""
    return reports.weekday_risk_return(star(spark, folder))


def seasonal_avg_return(spark: SparkSession, folder: str) -> DataFrame:
    """Mean intraday return by season and symbol."""
    return reports.seasonal_avg_return(star(spark, folder))


def seasonal_range_ranking(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """Mean daily range by season and symbol with the season ranking."""
    return reports.seasonal_range_ranking(star(spark, folder), symbols)


def dashboard_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's daily data source."""
    return reports.dashboard_daily_metrics(star(spark, folder))
