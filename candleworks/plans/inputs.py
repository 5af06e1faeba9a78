"""Loading the input tables of a job folder."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.sources.candle_files import normalize_candles, read_candle_files
from candleworks.sources.tables import read_table
from candleworks.schemas import WAREHOUSE_TABLES


def raw_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The landed candle table, with ``file_name`` naming each row's file."""
    return read_table(spark, folder, "candles")


def candles_of(spark: SparkSession, folder: str, interval: str = "30m") -> DataFrame:
    """Normalized candles of one interval; fails when no file of it exists."""
    return read_candle_files(raw_candles(spark, folder), interval)


def all_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized candles of every file and interval."""
    return normalize_candles(raw_candles(spark, folder))


def warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six warehouse tables of a folder."""
    return {name: read_table(spark, folder, name) for name in WAREHOUSE_TABLES}
