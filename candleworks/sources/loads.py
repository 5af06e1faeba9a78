"""Warehouse loads: each run writes plain Parquet tables to a new folder, which readers use once it is published.

A load is a folder of tables like any other.  Its last table, ``published``,
names the tables that the run finished; until that exists, readers keep to the
loads before it.  A run that stops halfway therefore changes nothing, and it
can be started again at any time.  One warehouse takes one load at a time; a
table format of the cluster's own can replace this where several must write at
once.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.sources.tables import read_table, table_path

PUBLISHED = "published"
PUBLISHED_SCHEMA = "load string, published_at timestamp_ntz, tables array<string>"


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet data at ``path`` with the given schema, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table of a folder and return it read back, which also cuts its lineage."""
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, load: str, tables: list[str]) -> None:
    """Let readers use the finished tables of a load folder."""
    name = load.rstrip("/").rsplit("/", 1)[1]
    row = spark.createDataFrame([(name, tables)], "load string, tables array<string>")
    write_table(row.select("load", F.localtimestamp().alias("published_at"), "tables").coalesce(1), load, PUBLISHED)


def published_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """For each table ever published under ``root``, the folder of the latest load that has it."""
    loads = read_if_exists(spark, table_path(f"{root.rstrip('/')}/*", PUBLISHED), PUBLISHED_SCHEMA)
    if loads is None:
        return {}
    tables = loads.select("load", "published_at", F.explode("tables").alias("name"))
    latest = tables.groupBy("name").agg(F.max_by("load", F.struct("published_at", "load")).alias("load"))
    return {row["name"]: f"{root.rstrip('/')}/{row['load']}" for row in latest.collect()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as last published under ``root``."""
    return read_table(spark, published_folders(spark, root)[name], name)


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str], batchsize: int = 2000) -> None:
    """Copy already merged warehouse tables into a relational database, dimensions first.

    Spark's JDBC writer has no upsert, so merging happens in Spark and each
    table is replaced whole, in batches of ``batchsize`` rows per insert.
    """
    order = ["dim_symbol", "dim_date", "dim_datetime", "dim_season", "fact_ohlcv", "fact_ohlcv_daily"]
    for name in [n for n in order if n in tables]:
        (
            tables[name]
            .write.mode("overwrite")
            .option("batchsize", batchsize)
            .option("truncate", "true")
            .jdbc(url, name, properties=properties)
        )


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], partition_column: str | None = None,
    lower: int = 0, upper: int = 0, partitions: int = 1,
) -> DataFrame:
    """Read one warehouse table over JDBC, split on a numeric column (e.g. ``date_id``) when given."""
    if partition_column:
        return spark.read.jdbc(url, name, partition_column, lower, upper, partitions, properties=properties)
    return spark.read.jdbc(url, name, properties=properties)
