"""Star-schema warehouse: dimensions, facts, upserts and constraint checks.

The warehouse keeps four dimensions (symbol, date, datetime, season) and two
facts (30-minute candles and daily bars).  Loads never delete: upserts
overwrite the listed columns of matched keys and add new keys with fresh
surrogate ids, and "insert missing" appends only unseen keys.  Both are
plain joins, so they run on any table format.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions import (
    SEASON_NAMES,
    date_id,
    datetime_id,
    season_id,
    to_warehouse_decimal,
)
from candleworks.operators.keys import next_id, number_rows
from candleworks.session import materialize
from candleworks.schemas import FACT_TYPES, MARKET_COLUMNS, PRICE_DECIMAL, VOLUME_DECIMAL

DEFAULT_EXCHANGE = "Binance.US"

FACT_KEYS = ["symbol_id", "datetime_id", "interval"]
DAILY_KEYS = ["symbol_id", "date_id"]
DAILY_VALUES = ["open", "high", "low", "close", "volume", "quote_asset_volume", "season_id"]


def split_symbol(symbol, quote_assets: list[str] | None = None):
    """(base_asset, quote_asset) columns of a pair.

    By default the quote is the last four characters, so a three-letter
    quote such as USD is split wrongly (BTCUSD gives BT and CUSD); pass
    ``quote_assets`` to match the longest listed suffix instead.
    """
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    quote = F.right(s, F.lit(4))
    if quote_assets:
        for q in sorted(quote_assets, key=len):
            quote = F.when(s.endswith(q.upper()) & (F.length(s) > len(q)), F.lit(q.upper())).otherwise(quote)
    base = F.substring(s, F.lit(1), F.greatest(F.length(s) - F.length(quote), F.lit(0)))
    return base, quote


def build_dim_symbol(candles: DataFrame, quote_assets: list[str] | None = None) -> DataFrame:
    """Symbol attributes of the distinct upper-case symbols of a normalized candle table."""
    symbols = candles.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
    base, quote = split_symbol("symbol", quote_assets)
    return symbols.select(
        "symbol",
        base.alias("base_asset"),
        quote.alias("quote_asset"),
        F.lit(DEFAULT_EXCHANGE).alias("exchange"),
        F.lit(None).cast("date").alias("launch_date"),
    )


def date_rows(dates: DataFrame, d: str = "d") -> DataFrame:
    """Date-dimension rows for a column of distinct dates."""
    c = F.col(d)
    return dates.select(
        date_id(c).alias("date_id"),
        c.alias("d"),
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.weekday(c).alias("weekday"),
        F.weekofyear(c).alias("week_of_year"),
    )


def build_dim_date(candles: DataFrame) -> DataFrame:
    """One row per UTC date on which a candle starts."""
    dates = candles.filter(F.col("open_time").isNotNull()).select(F.to_date("open_time").alias("d")).distinct()
    return date_rows(dates)


def datetime_rows(times: DataFrame, dt: str = "dt") -> DataFrame:
    """Datetime-dimension rows for a column of distinct timestamps."""
    c = F.col(dt)
    return times.select(
        datetime_id(c).alias("datetime_id"),
        c.alias("dt"),
        date_id(c).alias("date_id"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        F.second(c).alias("second"),
    )


def build_dim_datetime(candles: DataFrame) -> DataFrame:
    """One row per distinct candle start time."""
    times = candles.filter(F.col("open_time").isNotNull()).select(F.col("open_time").alias("dt")).distinct()
    return datetime_rows(times)


def season_rows(spark) -> DataFrame:
    """The four seasons with their fixed ids."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(SEASON_NAMES)], "season_id long, season_name string"
    )


def tag_season(dim_date: DataFrame, dim_season: DataFrame) -> DataFrame:
    """Season id and name of each date, by its month."""
    tagged = dim_date.select("date_id", season_id(F.month("d")).alias("season_id"))
    # dim_season holds four rows by definition.
    return tagged.join(F.broadcast(dim_season.select("season_id", "season_name")), "season_id", "left").select(
        "date_id", "season_id", "season_name"
    )


def typed_candles(candles: DataFrame, interval: str = "30m") -> DataFrame:
    """Candles with the keys and types of the intraday fact, but symbols by name.

    Rows with a NULL open time or market field are skipped; repeated rows
    stay.  Values are rounded half away from zero to the warehouse decimals.
    """
    complete = F.col("open_time").isNotNull()
    for c in MARKET_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return candles.filter(complete).select(
        "symbol",
        datetime_id("open_time").alias("datetime_id"),
        F.lit(interval).alias("interval"),
        *[to_warehouse_decimal(c, FACT_TYPES[c]).alias(c) for c in MARKET_COLUMNS],
    )


def build_fact_ohlcv(candles: DataFrame, dim_symbol: DataFrame, interval: str = "30m") -> DataFrame:
    """Intraday fact rows (see :func:`typed_candles`) for candles of known symbols."""
    rows = typed_candles(candles, interval).join(dim_symbol.select("symbol", "symbol_id"), "symbol")
    return rows.select(F.col("symbol_id").cast("long"), "datetime_id", "interval", *MARKET_COLUMNS)


def last_file_wins(candles: DataFrame) -> DataFrame:
    """One candle per symbol and warehouse time: that of the last file name, then of the latest open time."""
    best = F.max(F.struct("file_name", "open_time", *MARKET_COLUMNS)).alias("best")
    return candles.groupBy("symbol", datetime_id("open_time").alias("datetime_id")).agg(best).select("symbol", "best.*")


def change_summary(updates: DataFrame, fact: DataFrame, dim_symbol: DataFrame) -> DataFrame:
    """How many candles of a load are new, corrected or unchanged, per symbol and month.

    ``updates`` are typed candles, one per key.
    """
    stored = fact.join(dim_symbol.select("symbol_id", "symbol"), "symbol_id").select(
        "symbol", "datetime_id", "interval", F.struct(*MARKET_COLUMNS).alias("stored")
    )
    new = updates.select("symbol", "datetime_id", "interval", F.struct(*MARKET_COLUMNS).alias("loaded"))
    both = new.join(stored, ["symbol", "datetime_id", "interval"], "left")
    day = F.to_date(F.floor(F.col("datetime_id") / 1_000_000_000).cast("string"), "yyyyMMdd")
    same = F.col("loaded") == F.col("stored")
    return both.groupBy("symbol", F.trunc(day, "month").alias("month")).agg(
        F.count_if(F.col("stored").isNull()).alias("inserted"),
        F.count_if(~same).alias("updated"),
        F.count_if(same).alias("unchanged"),
    )


def _whole(c):
    return c.cast("decimal(38,0)")


def vwap(quote_volume: str = "quote_asset_volume", volume: str = "volume"):
    """Quote volume / base volume rounded half away from zero to 8 decimals; NULL at zero volume.

    Spark divides the two decimals at scale 14; rounding that again to 8
    places can go one unit too high when the exact quotient lies just below a
    half.  So the last digit is decided exactly: with b the quotient cut to 8
    places, the result is b + 1e-8 when quote >= (b + 0.5e-8) * volume, which
    compares integers (quote * 1e17 against (10 * b * 1e8 + 5) * volume * 1e8).
    """
    q, v = F.col(quote_volume), F.col(volume)
    qa, va = F.abs(q), F.abs(v)
    quotient = qa / va
    cut = F.floor(quotient, F.lit(8))
    whole = _whole
    q17 = whole(whole(qa * 100_000_000) * 1_000_000_000)
    half = whole(whole(cut * 100_000_000) * 10 + 5)
    up = q17 >= half * whole(va * 100_000_000)
    magnitude = F.when(up, cut + F.lit(Decimal("0.00000001"))).otherwise(cut)
    signed = F.when((q < 0) != (v < 0), -magnitude).otherwise(magnitude)
    return F.when(v != 0, signed).cast(VOLUME_DECIMAL)


def candle_vwap(fact: DataFrame) -> DataFrame:
    """Volume-weighted average price of each intraday fact row."""
    return fact.select("ohlcv_id", vwap().alias("vwap"))


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: list[str],
    update_columns: list[str],
    id_col: str,
    id_groups: list[str] | None = None,
    defaults: dict | None = None,
    start_id=None,
) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys`` without deleting anything.

    Matched keys take the update's ``update_columns`` and keep every other
    column, including ``id_col``; unmatched target rows are unchanged; new
    keys get ids above the target's largest, numbered in key order (in
    groups of ``id_groups`` for large inputs).  Columns of the target that
    updates do not carry take ``defaults`` for new rows.  ``updates`` must
    be unique on ``keys``.  The choice is made on presence flags, never by
    ``coalesce``, so an update can set a value to NULL.  Pass ``start_id``
    (a column or number) when ``target`` is only the part of a table the
    updates can touch, so new ids still exceed every id of the table.  The merge is
    checkpointed once, so the split into kept and new rows and the numbering
    of new rows read it instead of repeating the join.
    """
    defaults = defaults or {}
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in update_columns]).withColumn("_in_u", F.lit(True))
    t = target.withColumn("_in_t", F.lit(True))
    joined = t.join(u, keys, "full_outer")
    out = []
    for field in target.schema.fields:
        c = field.name
        if c in keys:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(F.col("_in_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).cast(field.dataType).alias(c))
        elif c == id_col:
            out.append(F.col(c))
        else:
            default = defaults.get(c)
            value = F.lit(default) if default is not None else F.lit(None)
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(c)).otherwise(value.cast(field.dataType)).alias(c))
    merged = materialize(joined.select(*out, F.col("_in_t")))
    existing = merged.filter(F.col("_in_t").isNotNull()).drop("_in_t")
    new = merged.filter(F.col("_in_t").isNull()).drop("_in_t", id_col)
    start = next_id(existing, id_col) if start_id is None else F.lit(start_id) if isinstance(start_id, int) else start_id
    numbered = number_rows(new, id_col, keys, start, id_groups)
    numbered = numbered.withColumn(id_col, F.col(id_col).cast(target.schema[id_col].dataType))
    return existing.unionByName(numbered)


def unique_updates(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key; repeated keys keep the largest value tuple, whatever the order."""
    pick = F.max(F.struct(*[F.col(c) for c in values])).alias("_v")
    return updates.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Append rows whose keys the target lacks; existing rows win and none are removed.

    Of several new rows with one key, the smallest by the other columns is taken.
    """
    others = [c for c in target.columns if c not in keys]
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    fresh = fresh.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_least")).select(*keys, "_least.*")
    return target.unionByName(fresh.select(*target.columns))


def upsert_dim_symbol(dim_symbol: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge symbol attributes; existing symbols keep id, exchange and launch date."""
    updates = updates.select("symbol", "base_asset", "quote_asset").distinct()
    merged = upsert(
        dim_symbol,
        updates,
        ["symbol"],
        ["base_asset", "quote_asset"],
        "symbol_id",
        defaults={"exchange": DEFAULT_EXCHANGE},
    )
    return merged.select(*dim_symbol.columns)


def upsert_fact_ohlcv(fact: DataFrame, updates: DataFrame, start_id=None) -> DataFrame:
    """Merge intraday rows on (symbol_id, datetime_id, interval); matched rows keep ohlcv_id.

    Repeated keys among the updates collapse to one row first.  New rows are
    numbered per symbol and day, after the largest existing id (or from
    ``start_id`` when ``fact`` is only the touched part of the table).
    """
    unique = unique_updates(updates, FACT_KEYS, MARKET_COLUMNS)
    target = fact.withColumn("_day", F.floor(F.col("datetime_id") / 1_000_000_000))
    unique = unique.withColumn("_day", F.floor(F.col("datetime_id") / 1_000_000_000))
    merged = upsert(
        target, unique, FACT_KEYS, MARKET_COLUMNS + ["_day"], "ohlcv_id", ["symbol_id", "_day"], start_id=start_id
    )
    return merged.select(*fact.columns)


def refresh_daily(daily: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed daily bars on (symbol_id, date_id); other rows stay as they are."""
    merged = upsert(daily, recomputed, DAILY_KEYS, DAILY_VALUES, "daily_id", ["symbol_id"])
    return merged.select(*daily.columns)


def daily_star(
    daily: DataFrame, dim_date: DataFrame, dim_season: DataFrame, dim_symbol: DataFrame
) -> DataFrame:
    """Daily fact with its date, season and symbol attributes; measures never repeat.

    Date and symbol are inner joins (unknown keys drop out); the season is a
    left join because a daily row's season may be NULL.  dim_season has four
    rows by definition and is broadcast; the other dimensions are joined by
    whatever strategy their measured size allows.
    """
    dates = dim_date.select("date_id", "d", "year", "month", "day", "weekday", "week_of_year")
    symbols = dim_symbol.select("symbol_id", "symbol", "base_asset", "quote_asset", "exchange")
    seasons = F.broadcast(dim_season.select("season_id", "season_name"))
    star = daily.join(dates, "date_id").join(symbols, "symbol_id").join(seasons, "season_id", "left")
    return star.select(
        "daily_id",
        "symbol_id",
        "date_id",
        "d",
        "year",
        "month",
        "day",
        "weekday",
        "week_of_year",
        "symbol",
        "base_asset",
        "quote_asset",
        "exchange",
        "season_id",
        "season_name",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_asset_volume",
    )


def daily_for_times(daily: DataFrame, dim_datetime: DataFrame, from_dt: str, to_dt: str) -> DataFrame:
    """Daily rows of the dates holding an intraday time in [from_dt, to_dt), each once."""
    lo = F.lit(from_dt).cast("timestamp_ntz")
    hi = F.lit(to_dt).cast("timestamp_ntz")
    dates = dim_datetime.filter((F.col("dt") >= lo) & (F.col("dt") < hi)).select("date_id")
    return daily.join(dates, "date_id", "left_semi").select(*daily.columns)


def compare_daily_bars(warehouse_bars: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Reconcile daily bars of the warehouse with bars resampled from candle files.

    Both inputs carry symbol, d, open, high, low, close; file prices are
    rounded half away from zero to six decimals before comparing.
    """
    prices = ["open", "high", "low", "close"]
    w = warehouse_bars.select("symbol", "d", *[F.col(p).alias(f"w_{p}") for p in prices]).withColumn(
        "in_warehouse", F.lit(True)
    )
    f = file_bars.select(
        "symbol", "d", *[to_warehouse_decimal(p, PRICE_DECIMAL).alias(f"f_{p}") for p in prices]
    ).withColumn("in_files", F.lit(True))
    joined = w.join(f, ["symbol", "d"], "full_outer")
    both = F.col("in_warehouse").isNotNull() & F.col("in_files").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"w_{p}").eqNullSafe(F.col(f"f_{p}")) for p in prices])
    return joined.select(
        "symbol",
        "d",
        F.coalesce("in_warehouse", F.lit(False)).alias("in_warehouse"),
        F.coalesce("in_files", F.lit(False)).alias("in_files"),
        F.when(both, same).alias("matches"),
    )


# Constraint names and columns of the warehouse, as the schema declares them.
PRIMARY_KEYS = {
    "dim_symbol": "symbol_id",
    "dim_date": "date_id",
    "dim_datetime": "datetime_id",
    "dim_season": "season_id",
    "fact_ohlcv": "ohlcv_id",
    "fact_ohlcv_daily": "daily_id",
}
UNIQUE_KEYS = {
    "dim_symbol": ["symbol"],
    "dim_date": ["d"],
    "dim_datetime": ["dt"],
    "dim_season": ["season_name"],
    "fact_ohlcv": ["symbol_id", "datetime_id", "interval"],
    "fact_ohlcv_daily": ["symbol_id", "date_id"],
}
NULLABLE = {"dim_symbol": {"launch_date"}, "fact_ohlcv_daily": {"season_id"}, "fact_ohlcv": {"vwap"}}
FOREIGN_KEYS = [
    ("dim_datetime", "date_id", "dim_date"),
    ("fact_ohlcv", "symbol_id", "dim_symbol"),
    ("fact_ohlcv", "datetime_id", "dim_datetime"),
    ("fact_ohlcv_daily", "symbol_id", "dim_symbol"),
    ("fact_ohlcv_daily", "date_id", "dim_date"),
    ("fact_ohlcv_daily", "season_id", "dim_season"),
]


def _table_checks(table: str, df: DataFrame) -> DataFrame:
    """Primary-key, unique-key and not-null violations of one table in one aggregate.

    Rows beyond the first per key equal the non-null keys minus the distinct
    keys; ``count_distinct`` over several columns skips rows with a NULL in
    any of them, as the unique constraint does.
    """
    pk = PRIMARY_KEYS[table]
    uq = UNIQUE_KEYS[table]
    nullable = NULLABLE.get(table, set())
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns if c not in nullable])
    uq_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in uq])
    row = df.agg(
        (F.count_if(F.col(pk).isNotNull()) - F.count_distinct(pk)).alias("pk"),
        (F.count_if(uq_present) - F.count_distinct(*uq)).alias("uq"),
        F.count_if(any_null).alias("nn"),
    )
    names = [(f"{table}.pk", "pk"), (f"{table}.unique.{','.join(uq)}", "uq"), (f"{table}.notnull", "nn")]
    pairs = F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.col(c).cast("long").alias("violations")) for n, c in names])
    return row.select(F.inline(pairs))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for every key, not-null and foreign-key constraint; 0 when clean."""
    parts = [_table_checks(table, tables[table]) for table in PRIMARY_KEYS]
    for child, column, parent in FOREIGN_KEYS:
        parent_key = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
        orphans = tables[child].select(column).filter(F.col(column).isNotNull()).join(parent_key, column, "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(f"{child}.fk.{column}").alias("constraint_name"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)
