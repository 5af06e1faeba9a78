"""Candle files: one Parquet dataset per symbol and interval.

Raw candles carry a ``file_name`` column naming the file they came from,
``<symbol>_<interval>.parquet``.  :func:`scan_candle_directory` produces that
column from a directory of such files; a table that already has it (as the
landed candle table does) is used as is.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks.functions import clean_double, file_interval, from_epoch_micros, normalized_symbol
from candleworks.schemas import CANDLE_SCHEMA, DOUBLE_MARKET_COLUMNS

# Folder names cannot hold an empty value, which would read back as NULL.
BLANK = "(blank)"


class NoCandleFiles(ValueError):
    """Raised when no candle file of the requested interval exists."""


def scan_candle_directory(
    spark: SparkSession, directory: str, interval: str = "*", nanosecond_times: bool = False
) -> DataFrame:
    """Read ``<symbol>_<interval>.parquet`` files of a directory with their file names.

    The glob narrows the listing to one interval, so other files are never
    opened.  ``file_name`` comes from the Parquet reader's file metadata: the
    file's own name, or the folder's name when the dataset is a folder of
    part files.

    Files written by pandas store times as nanoseconds, which Spark's
    timestamp types reject; with ``nanosecond_times`` the two time columns
    are read as integers and converted to microsecond ``timestamp_ntz``.
    """
    pattern = f"{directory.rstrip('/')}/*_{interval}.parquet"
    file_schema = T.StructType([f for f in CANDLE_SCHEMA.fields if f.name != "file_name"])
    times = ("open_time", "close_time")
    if nanosecond_times:
        read_schema = T.StructType(
            [T.StructField(f.name, T.LongType()) if f.name in times else f for f in file_schema.fields]
        )
        df = spark.read.schema(read_schema).parquet(pattern)
        for c in times:
            df = df.withColumn(c, from_epoch_micros(F.floor(F.col(c) / 1000)))
    else:
        df = spark.read.schema(file_schema).parquet(pattern)
    parts = F.split(F.col("_metadata.file_path"), "/")
    parent = F.element_at(parts, -2)
    name = F.when(parent.endswith(".parquet"), parent).otherwise(F.element_at(parts, -1))
    return df.select(name.alias("file_name"), *[f.name for f in file_schema.fields])


def of_interval(raw: DataFrame, interval: str) -> DataFrame:
    """Rows of files named ``*_<interval>.parquet``."""
    return raw.filter(F.col("file_name").endswith(f"_{interval}.parquet"))


def normalize_candles(raw: DataFrame, keep_ignore: bool = False) -> DataFrame:
    """Upper-case, trimmed symbol; interval from the file name; NaN turned into NULL.

    The unused field ``ignore`` is left out unless asked for.
    """
    cols = []
    for field in CANDLE_SCHEMA.fields:
        name = field.name
        if name == "symbol":
            cols.append(normalized_symbol("symbol").alias("symbol"))
        elif name in DOUBLE_MARKET_COLUMNS:
            cols.append(clean_double(name).alias(name))
        elif name == "ignore" and not keep_ignore:
            continue
        else:
            cols.append(F.col(name))
    return raw.select(*cols).withColumn("interval", file_interval("file_name"))


def read_candle_files(raw: DataFrame, interval: str = "30m", check: bool = True) -> DataFrame:
    """All candles of one interval as one long table with upper-case symbols.

    Repeated rows are kept.  With ``check`` the call fails when no file of the
    interval exists; the check reads a single row.
    """
    rows = of_interval(raw, interval)
    if check and rows.select("file_name").limit(1).count() == 0:
        raise NoCandleFiles(f"no candle file of interval {interval!r}")
    out = normalize_candles(rows)
    return out.select(
        "file_name",
        "interval",
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "close_time",
        "quote_asset_volume",
        "num_trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def write_candle_datasets(candles: DataFrame, root: str) -> None:
    """Write one dataset per ``interval`` and ``symbol``; each takes the place of the earlier one, others stay.

    Every write has a folder of its own, ``run=<time>``, and readers take the
    latest run of each dataset, so no file is ever overwritten or removed.
    """
    named = {c: F.when(F.col(c) == "", BLANK).otherwise(F.col(c)) for c in ("interval", "symbol")}
    (
        candles.withColumns(named)
        .hint("rebalance", "interval", "symbol")
        .sortWithinPartitions("interval", "symbol", "open_time")
        .write.mode("errorifexists")
        .partitionBy("interval", "symbol")
        .parquet(f"{root}/run={time.time_ns()}")
    )


def read_candle_datasets(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """The given candle fields of the latest run of every dataset under ``root``, with ``interval`` and ``symbol``."""
    groups = [T.StructField("interval", T.StringType()), T.StructField("symbol", T.StringType())]
    schema = T.StructType([CANDLE_SCHEMA[name] for name in fields] + groups + [T.StructField("run", T.LongType())])
    rows = spark.read.schema(schema).parquet(root)
    # Reads folder names only; Spark then skips the folders of earlier runs.
    latest = rows.groupBy("interval", "symbol").agg(F.max("run").alias("run"))
    same = rows["run"] == latest["run"]
    for c in ("interval", "symbol"):
        same &= rows[c].eqNullSafe(latest[c])
    current = rows.join(latest, same, "left_semi").drop("run")
    return current.withColumns({c: F.when(F.col(c) == BLANK, "").otherwise(F.col(c)) for c in ("interval", "symbol")})
