"""Streaming jobs: daily bars, quality counters and the intraday fact upsert.

Each job reads candles with ``readStream`` (any arrival order, late rows
included), keeps its progress in a checkpoint, and writes to a change log
(see :mod:`candleworks.streaming.changelog`).  The functions taking a
folder run the stream until every available file is processed
(``availableNow``) and return the final result; production callers pass
their own stream source and keep the query running.
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions import finite_or_null
from candleworks.operators import keys as keys_module
from candleworks.operators import warehouse
from candleworks.operators.quality import invalid_ohlc_flag, negative_flag, with_defects
from candleworks.operators.resample import first_value, last_value
from candleworks.schemas import CANDLE_SCHEMA, FACT_TYPES, MARKET_COLUMNS
from candleworks.session import materialize, new_run_dir
from candleworks.sources.candle_files import normalize_candles
from candleworks.sources.loads import read_if_exists
from candleworks.sources.tables import read_table
from candleworks.streaming.changelog import EPOCH, ChangeLog

DAILY_BAR_LOG = (
    f"symbol string, d date, open double, high double, low double, close double, "
    f"volume double, candles long, {EPOCH} long"
)
KEY_COUNTER_LOG = (
    f"file_name string, symbol string, open_time timestamp_ntz, n long, missing_cells long, "
    f"parse_errors long, negative long, invalid_ohlc long, {EPOCH} long"
)
FACT_LOG = (
    "ohlcv_id long, symbol_id long, datetime_id long, interval string, open decimal(18,6), "
    "high decimal(18,6), low decimal(18,6), close decimal(18,6), volume decimal(24,8), "
    "quote_asset_volume decimal(24,8), num_trades int, taker_buy_base decimal(24,8), "
    f"taker_buy_quote decimal(24,8), {EPOCH} long"
)


def candle_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's candle table read as a stream of files."""
    reader = spark.readStream.schema(CANDLE_SCHEMA).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/candles[.]parquet")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_bar_updates(candles: DataFrame, interval: str = "30m") -> DataFrame:
    """Streaming aggregate of daily bars per symbol; every batch emits the days it changed."""
    rows = normalize_candles(candles.filter(F.col("file_name").endswith(f"_{interval}.parquet")))
    rows = rows.filter(F.col("open_time").isNotNull())
    return rows.groupBy("symbol", F.to_date("open_time").alias("d")).agg(
        first_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("candles"),
    )


def start_daily_bars(candles: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining daily bars from a candle stream into the change log at ``root``.

    No watermark is set, so a row arriving any time later still updates its
    day.
    """
    log = ChangeLog(candles.sparkSession, root, ["symbol", "d"])
    writer = (
        daily_bar_updates(candles)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.append)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_daily_bars(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily bars maintained by a stream over the folder's candles; returns the final bars."""
    run = target or new_run_dir(spark, "stream-daily-bars")
    _run(start_daily_bars(candle_stream(spark, folder), f"{run}/bars", f"{run}/checkpoint"))
    bars = ChangeLog(spark, f"{run}/bars", ["symbol", "d"]).current(DAILY_BAR_LOG)
    return bars.select("symbol", "d", "open", "high", "low", "close", "volume", "candles")


def key_counter_updates(candles: DataFrame) -> DataFrame:
    """Streaming counters per (file, symbol, open time); duplicates need the per-key count."""
    rows = with_defects(normalize_candles(candles))
    return rows.groupBy("file_name", "symbol", "open_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("missing_cells").cast("long").alias("missing_cells"),
        F.sum("parse_errors").cast("long").alias("parse_errors"),
        F.count_if("negative").alias("negative"),
        F.count_if("invalid_ohlc").alias("invalid_ohlc"),
    )


def file_counters(keys: DataFrame) -> DataFrame:
    """Fold per-key counters into one row per file."""
    return keys.groupBy(F.col("file_name").alias("file")).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicates"),
        F.sum("missing_cells").cast("long").alias("missing_values"),
        F.sum("parse_errors").cast("long").alias("numeric_parse_errors"),
        F.sum("negative").cast("long").alias("negative_rows"),
        F.sum("invalid_ohlc").cast("long").alias("invalid_ohlc_rows"),
    )


def stream_quality_counters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running quality counters per candle file; returns the counters after all rows arrived."""
    run = target or new_run_dir(spark, "stream-quality")
    log = ChangeLog(spark, f"{run}/keys", ["file_name", "symbol", "open_time"])
    query = (
        key_counter_updates(candle_stream(spark, folder))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(log.append)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return file_counters(log.current(KEY_COUNTER_LOG))


class FactUpserter:
    """foreachBatch sink that upserts valid candles of known symbols into the intraday fact.

    The fact is the base table plus a change log of upserted rows.  Each
    batch reads only the current rows of the keys it carries (a semi join
    with the batch's keys, which Spark broadcasts when the batch is small),
    merges into them, and appends the merged rows.  New ids start above the
    largest id of base and log together.  Reapplying a batch gives the same
    rows and ids.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, dim_symbol: DataFrame, root: str, interval: str = "30m"):
        self.spark = spark
        self.base = base
        self.dim_symbol = dim_symbol
        self.interval = interval
        self.log = ChangeLog(spark, root, warehouse.FACT_KEYS)

    def _latest(self, keys: DataFrame | None = None) -> DataFrame | None:
        raw = read_if_exists(self.spark, self.log.root, FACT_LOG)
        if raw is None:
            return None
        if keys is not None:
            raw = raw.join(keys, warehouse.FACT_KEYS, "left_semi")
        values = [c for c in raw.columns if c not in warehouse.FACT_KEYS and c != EPOCH]
        latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
        return raw.groupBy(*warehouse.FACT_KEYS).agg(latest).select(
            *warehouse.FACT_KEYS, *[F.col(f"_v.{c}").alias(c) for c in values]
        )

    def current(self, keys: DataFrame | None = None) -> DataFrame:
        """The fact as it stands, or only the rows of ``keys``."""
        base = self.base if keys is None else self.base.join(keys, warehouse.FACT_KEYS, "left_semi")
        changed = self._latest(keys)
        if changed is None:
            return base
        kept = base.join(changed.select(*warehouse.FACT_KEYS), warehouse.FACT_KEYS, "left_anti")
        return kept.unionByName(changed.select(*self.base.columns))

    def _next_id(self):
        ids = self.base.select("ohlcv_id")
        logged = read_if_exists(self.spark, self.log.root, FACT_LOG)
        if logged is not None:
            ids = ids.unionByName(logged.select("ohlcv_id"))
        return keys_module.next_id(ids, "ohlcv_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = normalize_candles(batch.filter(F.col("file_name").endswith(f"_{self.interval}.parquet")))
        rows = rows.filter(~negative_flag() & ~invalid_ohlc_flag())
        updates = warehouse.build_fact_ohlcv(rows, self.dim_symbol, self.interval)
        unique = materialize(warehouse.unique_updates(updates, warehouse.FACT_KEYS, MARKET_COLUMNS))
        state = self.current(unique.select(*warehouse.FACT_KEYS))
        merged = warehouse.upsert_fact_ohlcv(state, unique, start_id=self._next_id())
        self.log.append(merged.select(*self.base.columns), batch_id)


def stream_fact_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert streamed 30-minute candles into the intraday fact; returns the fact afterwards."""
    run = target or new_run_dir(spark, "stream-fact")
    sink = FactUpserter(
        spark, read_table(spark, folder, "fact_ohlcv"), read_table(spark, folder, "dim_symbol"), f"{run}/fact_changes"
    )
    query = (
        candle_stream(spark, folder)
        .writeStream.option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return sink.current()


# Of candles with one key the largest by these fields, in this order, is stored.
WINNER_ORDER = [
    "volume", "num_trades", "quote_asset_volume", "open", "high", "low", "close", "taker_buy_base", "taker_buy_quote"
]
BEST_LOG = f"symbol string, datetime_id long, interval string, {', '.join(f'{c} {FACT_TYPES[c].simpleString()}' for c in WINNER_ORDER)}"
SYMBOL_LOG = "symbol_id long, symbol string"


def rejection_reasons() -> Column:
    """Why a normalized candle cannot enter the intraday fact; an empty list if it can."""
    missing = F.col("open_time").isNull()
    too_large = F.lit(False)
    for c in MARKET_COLUMNS:
        value = F.col(c) if c == "num_trades" else finite_or_null(c)
        missing = missing | value.isNull()
        too_large = too_large | (value.isNotNull() & F.col(c).try_cast(FACT_TYPES[c]).isNull())
    failed = {"invalid_ohlc": invalid_ohlc_flag(), "missing_value": missing, "negative_value": negative_flag(), "too_large": too_large}
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in failed.items()]))


class BestCandles:
    """foreachBatch sink that keeps the best candle of every key and sets bad rows aside.

    A batch writes its bad rows with their reasons, then its new symbols, then
    its best candle per key.  The best of a key is the largest by value, so the
    result is the same in whatever order candles arrive, and a batch that is
    repeated after a stop changes nothing.  No batch reads the fact or the
    candles of earlier batches.
    """

    def __init__(self, dim_symbol: DataFrame, root: str, interval: str = "30m"):
        self.spark = dim_symbol.sparkSession
        self.dim_symbol = dim_symbol
        self.root = root.rstrip("/")
        self.interval = interval

    def symbols(self) -> DataFrame:
        """Known symbols and those that the stream added, with their ids."""
        known = self.dim_symbol.select("symbol_id", "symbol")
        added = read_if_exists(self.spark, f"{self.root}/symbols", SYMBOL_LOG)
        return known if added is None else known.unionByName(added)

    def rejected(self) -> DataFrame:
        """Bad rows with their reasons; of a repeated batch only the last attempt counts."""
        rows = self.spark.read.parquet(f"{self.root}/rejected")
        last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(last, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(F.col("file_name").endswith(f"_{self.interval}.parquet"))
        rows = materialize(normalize_candles(files).withColumn("reasons", rejection_reasons()))
        bad = rows.where(F.size("reasons") > 0)
        bad.write.mode("errorifexists").parquet(f"{self.root}/rejected/batch={batch_id}/attempt={time.time_ns()}")
        good = rows.where(F.size("reasons") == 0)
        named = keys_module.assign_surrogate_keys(self.symbols(), good.select("symbol"), "symbol", "symbol_id")
        named.where("is_new").select("symbol_id", "symbol").write.mode("append").parquet(f"{self.root}/symbols")
        self._best(warehouse.typed_candles(good, self.interval)).write.mode("append").parquet(f"{self.root}/best")

    @staticmethod
    def _best(candles: DataFrame) -> DataFrame:
        best = F.max(F.struct(*WINNER_ORDER)).alias("best")
        return candles.groupBy("symbol", "datetime_id", "interval").agg(best).select("symbol", "datetime_id", "interval", "best.*")

    def merged_into(self, fact: DataFrame) -> DataFrame:
        """The intraday fact with the best candles in place of the stored ones, and the new ones added."""
        best = self._best(self.spark.read.schema(BEST_LOG).parquet(f"{self.root}/best"))
        return warehouse.upsert_fact_ohlcv(fact, best.join(self.symbols(), "symbol").drop("symbol"))


def start_best_candles(candles: DataFrame, sink: BestCandles, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start collecting the best candles of a stream; a restart with the same folders goes on where it stopped."""
    writer = candles.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_fact_upsert_final(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The intraday fact after all 30-minute candles arrived as a stream, bad ones kept out row by row."""
    run = target or new_run_dir(spark, "stream-best")
    sink = BestCandles(read_table(spark, folder, "dim_symbol"), run)
    _run(start_best_candles(candle_stream(spark, folder), sink, f"{run}/checkpoint"))
    fact = sink.merged_into(read_table(spark, folder, "fact_ohlcv")).join(sink.symbols(), "symbol_id")
    return fact.select("ohlcv_id", "symbol", "datetime_id", "interval", *MARKET_COLUMNS)
