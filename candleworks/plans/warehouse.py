"""Warehouse jobs: dimension builders, loads, the daily rollup and publishing.

Loads read the warehouse as it was last published, or a plain folder of tables
before the first load, compute the merged tables with joins, write them to a
new folder - dimensions first, then facts - check every constraint on what was
written and only then publish.  A run that stops before publishing leaves
the current warehouse untouched, so rerunning it is always safe.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import keys, resample, warehouse
from candleworks.operators.quality import enforce_quality_gate
from candleworks.plans import acquisition
from candleworks.plans.inputs import candles_of, raw_candles
from candleworks.schemas import MARKET_COLUMNS, WAREHOUSE_TABLES
from candleworks.session import new_run_dir
from candleworks.sources.candle_files import normalize_candles, of_interval
from candleworks.sources.loads import publish, published_folders, write_table
from candleworks.sources.tables import read_table

log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """Raised when a load's tables break a warehouse constraint; nothing is published."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def build_dim_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol attributes derived from the 30-minute candle files."""
    return warehouse.build_dim_symbol(candles_of(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """One date row per UTC date on which a 30-minute candle starts."""
    return warehouse.build_dim_date(candles_of(spark, folder))


def build_dim_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """One datetime row per distinct 30-minute candle start."""
    return warehouse.build_dim_datetime(candles_of(spark, folder))


def tag_season(spark: SparkSession, folder: str) -> DataFrame:
    """Season of every date of the date dimension."""
    return warehouse.tag_season(_table(spark, folder, "dim_date"), _table(spark, folder, "dim_season"))


def build_fact_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday fact rows for 30-minute candles of known symbols."""
    return warehouse.build_fact_ohlcv(candles_of(spark, folder), _table(spark, folder, "dim_symbol"))


def candle_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price of each intraday fact row."""
    return warehouse.candle_vwap(_table(spark, folder, "fact_ohlcv"))


def upsert_dim_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol dimension after merging the symbols of the 30-minute files."""
    updates = warehouse.build_dim_symbol(candles_of(spark, folder))
    return warehouse.upsert_dim_symbol(_table(spark, folder, "dim_symbol"), updates)


def insert_missing_dimensions(
    dim_date: DataFrame, dim_datetime: DataFrame, candles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Date and datetime dimensions with unseen candle times appended; existing rows win.

    Dates come from the datetime rows actually added and from the candles,
    so every date_id of the datetime dimension exists in the date dimension.
    """
    new_times = warehouse.build_dim_datetime(candles)
    datetimes = warehouse.insert_missing(dim_datetime, new_times, ["datetime_id"])
    new_dates = warehouse.build_dim_date(candles)
    dates = warehouse.insert_missing(dim_date, new_dates, ["date_id"])
    return dates, datetimes


def insert_missing_datetimes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the date and datetime dimensions with unseen 30-minute candle times; return the datetimes.

    Dates are written before the datetimes that refer to them, and both are
    published together under ``target``.
    """
    dates, datetimes = insert_missing_dimensions(
        _table(spark, folder, "dim_date"), _table(spark, folder, "dim_datetime"), candles_of(spark, folder)
    )
    load = new_run_dir(spark, "load", target or new_run_dir(spark, "dimensions"))
    write_table(dates, load, "dim_date")
    written = write_table(datetimes, load, "dim_datetime")
    publish(spark, load, ["dim_date", "dim_datetime"])
    return written


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for every symbol of the candle table; known symbols keep theirs."""
    symbols = normalize_candles(raw_candles(spark, folder)).select("symbol").filter(F.col("symbol").isNotNull())
    return keys.assign_surrogate_keys(_table(spark, folder, "dim_symbol"), symbols, "symbol", "symbol_id")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the warehouse's constraints."""
    return warehouse.check_constraints({name: _table(spark, folder, name) for name in WAREHOUSE_TABLES})


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars rolled up from the intraday fact."""
    return resample.rollup_daily(
        _table(spark, folder, "fact_ohlcv"), _table(spark, folder, "dim_datetime"), _table(spark, folder, "dim_date")
    )


def daily_star(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fact with date, season and symbol attributes."""
    return warehouse.daily_star(
        _table(spark, folder, "fact_ohlcv_daily"),
        _table(spark, folder, "dim_date"),
        _table(spark, folder, "dim_season"),
        _table(spark, folder, "dim_symbol"),
    )


def daily_for_times(
    spark: SparkSession, folder: str, from_dt: str = "2023-02-06 04:30:00", to_dt: str = "2023-02-06 12:00:00"
) -> DataFrame:
    """Daily rows of the dates holding an intraday time in [from_dt, to_dt)."""
    return warehouse.daily_for_times(
        _table(spark, folder, "fact_ohlcv_daily"), _table(spark, folder, "dim_datetime"), from_dt, to_dt
    )


def named_daily_bars(daily: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily bars keyed by symbol name and date instead of surrogate ids."""
    return (
        daily.join(dim_symbol.select("symbol_id", "symbol"), "symbol_id")
        .join(dim_date.select("date_id", "d"), "date_id")
    )


def compare_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile warehouse daily bars with bars resampled from the candle files."""
    rolled = rollup_daily(spark, folder)
    named = named_daily_bars(rolled, _table(spark, folder, "dim_symbol"), _table(spark, folder, "dim_date"))
    files = resample.resample_daily_ohlc(candles_of(spark, folder))
    return warehouse.compare_daily_bars(named, files)


def dashboard_source(tables: dict[str, DataFrame]) -> DataFrame:
    """The daily fact with its four dimensions, as the dashboard reads it."""
    star = warehouse.daily_star(
        tables["fact_ohlcv_daily"], tables["dim_date"], tables["dim_season"], tables["dim_symbol"]
    )
    return star.select(
        "daily_id",
        "symbol",
        "d",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("weekday").cast("int"),
        "season_name",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_asset_volume",
    )


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's data source read from a folder of warehouse tables."""
    return dashboard_source({name: _table(spark, folder, name) for name in WAREHOUSE_TABLES})


def current_warehouse(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """The six tables as last published under ``root``; those never published there come from ``folder``."""
    published = published_folders(spark, root)
    return {name: read_table(spark, published.get(name, folder), name) for name in WAREHOUSE_TABLES}


def publish_checked(spark: SparkSession, load: str, written: dict[str, DataFrame], current: dict[str, DataFrame]) -> None:
    """Check every constraint with the written tables in place of the current ones, then publish them together.

    Raises :class:`ConstraintViolation` (and publishes nothing) when any
    constraint is broken.
    """
    report = warehouse.check_constraints({name: written.get(name, current[name]) for name in WAREHOUSE_TABLES})
    broken = [(r["constraint_name"], r["violations"]) for r in report.filter(F.col("violations") > 0).collect()]
    if broken:
        raise ConstraintViolation(f"{load} not published: {broken}")
    publish(spark, load, list(written))


def write_warehouse_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write the six tables to a new load, dimensions before facts, and publish it; returns its folder."""
    load = new_run_dir(spark, "load", root)
    written = {name: write_table(tables[name], load, name) for name in WAREHOUSE_TABLES}
    publish_checked(spark, load, written, tables)
    return load


def write_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Persist the star schema to a new warehouse location and read the daily fact back."""
    tables = {name: _table(spark, folder, name) for name in WAREHOUSE_TABLES}
    load = write_warehouse_tables(spark, tables, target or new_run_dir(spark, "warehouse"))
    return read_table(spark, load, "fact_ohlcv_daily")


def merge_candles(
    candles: DataFrame, current: dict[str, DataFrame], load: str, interval: str = "30m"
) -> dict[str, DataFrame]:
    """Merge candles, one per symbol and time, into the dimensions and the intraday fact of a new load.

    Writes the symbol, date and datetime dimensions first, then the fact, and
    returns the written tables; nothing is published here.
    """
    dates, datetimes = insert_missing_dimensions(current["dim_date"], current["dim_datetime"], candles)
    dims = {
        "dim_symbol": warehouse.upsert_dim_symbol(current["dim_symbol"], warehouse.build_dim_symbol(candles)),
        "dim_date": dates,
        "dim_datetime": datetimes,
    }
    # The three dimensions are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        futures = {name: pool.submit(write_table, df, load, name) for name, df in dims.items()}
        written = {name: f.result() for name, f in futures.items()}
    updates = warehouse.build_fact_ohlcv(candles, written["dim_symbol"], interval)
    fact = warehouse.upsert_fact_ohlcv(current["fact_ohlcv"], updates)
    return {**written, "fact_ohlcv": write_table(fact, load, "fact_ohlcv")}


def accepted_candles(files: DataFrame, gate: DataFrame) -> DataFrame:
    """Candles of the files that pass the gate, one per symbol and warehouse time; the last file wins."""
    passing = files.join(gate.filter("passed").select("file_name"), "file_name", "left_semi")
    return warehouse.last_file_wins(normalize_candles(passing))


def load_candle_files(
    raw: DataFrame, current: dict[str, DataFrame], load: str, interval: str = "30m"
) -> dict[str, DataFrame]:
    """Gate the candle files of ``interval`` and merge the passing ones into a new load.

    The rejected files are written first, with their reasons, as the table
    ``rejected_files``; none of their rows is loaded.  See :func:`merge_candles`
    for the tables returned.
    """
    files = of_interval(raw, interval)
    gate = write_table(enforce_quality_gate(files), load, "file_gate")
    rejected = write_table(gate.filter("not passed").select("file_name", "reasons"), load, "rejected_files")
    count = rejected.count()
    if count:
        log.warning("%d candle files not loaded; reasons are in %s", count, load)
    return merge_candles(accepted_candles(files, gate), current, load, interval)


def refresh_daily_tables(tables: dict[str, DataFrame], load: str, interval: str = "30m") -> DataFrame:
    """Recompute daily bars from the intraday candles of ``interval`` and write the daily fact with them."""
    recomputed = resample.rollup_daily(tables["fact_ohlcv"], tables["dim_datetime"], tables["dim_date"], interval)
    return write_table(warehouse.refresh_daily(tables["fact_ohlcv_daily"], recomputed), load, "fact_ohlcv_daily")


def load_warehouse(spark: SparkSession, folder: str, target: str | None = None, interval: str = "30m") -> DataFrame:
    """Whole load job: gate the candle files, merge passing ones, check and publish.

    Starts from the warehouse published at ``target`` when there is one,
    else from the folder's warehouse tables.  Returns the published intraday
    fact with symbol names.
    """
    load = run_load(spark, folder, target, interval)
    symbols = read_table(spark, load, "dim_symbol").select("symbol_id", "symbol")
    fact = read_table(spark, load, "fact_ohlcv").join(symbols, "symbol_id")
    return fact.select("ohlcv_id", "symbol", "datetime_id", "interval", *MARKET_COLUMNS)


def run_load(spark: SparkSession, folder: str, target: str | None = None, interval: str = "30m") -> str:
    """Load the candle files of a folder, publish the result and return the load's folder."""
    root = target or new_run_dir(spark, "warehouse")
    current = current_warehouse(spark, folder, root)
    load = new_run_dir(spark, "load", root)
    publish_checked(spark, load, load_candle_files(raw_candles(spark, folder), current, load, interval), current)
    return load


def load_gate_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the candle files and return the report written beside the load: rejected files with all their reasons."""
    return read_table(spark, run_load(spark, folder, target), "rejected_files")


def load_change_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What a load of the candle files would change, per symbol and month; writes nothing.

    Compares with the warehouse published at ``target``, or with the folder's tables.
    """
    if target:
        current = current_warehouse(spark, folder, target)
    else:
        current = {name: _table(spark, folder, name) for name in ("fact_ohlcv", "dim_symbol")}
    files = of_interval(raw_candles(spark, folder), "30m")
    updates = warehouse.typed_candles(accepted_candles(files, enforce_quality_gate(files)))
    return warehouse.change_summary(updates, current["fact_ohlcv"], current["dim_symbol"])


def upsert_fact_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday fact after merging candles of known symbols from passing 30-minute files."""
    files = of_interval(raw_candles(spark, folder), "30m")
    gate = enforce_quality_gate(files)
    updates = warehouse.build_fact_ohlcv(accepted_candles(files, gate), _table(spark, folder, "dim_symbol"))
    return warehouse.upsert_fact_ohlcv(_table(spark, folder, "fact_ohlcv"), updates)


def refresh_daily_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole rollup job: recompute daily bars, upsert them and publish the daily fact."""
    root = target or new_run_dir(spark, "warehouse")
    current = current_warehouse(spark, folder, root)
    load = new_run_dir(spark, "load", root)
    daily = refresh_daily_tables(current, load)
    publish_checked(spark, load, {"fact_ohlcv_daily": daily}, current)
    return daily


def publish_with_daily(
    spark: SparkSession, load: str, loaded: dict[str, DataFrame], current: dict[str, DataFrame], interval: str = "30m"
) -> DataFrame:
    """Bring the daily fact up to date with a load, publish all its tables together and return the daily bars by name."""
    daily = refresh_daily_tables({**current, **loaded}, load, interval)
    publish_checked(spark, load, {**loaded, "fact_ohlcv_daily": daily}, current)
    named = named_daily_bars(daily, loaded["dim_symbol"], loaded["dim_date"])
    return named.select("symbol", "d", "open", "high", "low", "close", "volume", "quote_asset_volume", "season_id")


def incremental_warehouse_load(
    spark: SparkSession, folder: str, target: str | None = None, interval: str = "30m"
) -> DataFrame:
    """Load new and corrected candle files, then refresh the daily fact, as one publish.

    Returns the published daily fact keyed by symbol and date.
    """
    root = target or new_run_dir(spark, "warehouse")
    current = current_warehouse(spark, folder, root)
    load = new_run_dir(spark, "load", root)
    loaded = load_candle_files(raw_candles(spark, folder), current, load, interval)
    return publish_with_daily(spark, load, loaded, current, interval)


def refresh_warehouse_from_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole refresh in one run: landed API pages become candle datasets, the star schema and daily bars.

    Writes the passing 30-minute series as candle datasets under
    ``target/candles``, with a report of the others, then merges them into the
    warehouse under ``target`` like one accepted file.  Returns the published
    daily fact keyed by symbol and date.
    """
    root = target or new_run_dir(spark, "warehouse")
    current = current_warehouse(spark, folder, root)
    fetched = acquisition.write_passing_series(spark, _table(spark, folder, "kline_pages").where("interval = '30m'"), root)
    load = new_run_dir(spark, "load", root)
    loaded = merge_candles(fetched.withColumn("symbol", F.upper("symbol")), current, load)
    return publish_with_daily(spark, load, loaded, current)
