"""A folder of tables stored as one Parquet dataset per table name."""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
