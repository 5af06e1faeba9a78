"""Column lists and schemas shared by the operators."""

from pyspark.sql import types as T

# The nine market fields of a candle, in the order the candle API sends them.
MARKET_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "num_trades",
    "taker_buy_base",
    "taker_buy_quote",
]

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Market fields stored as floating point (num_trades is an integer).
DOUBLE_MARKET_COLUMNS = [c for c in MARKET_COLUMNS if c != "num_trades"]

# Columns every candle file must carry to be loaded.
REQUIRED_COLUMNS = ["open_time", *MARKET_COLUMNS, "symbol"]

# Positional fields of one candle array in a raw API page.
KLINE_FIELDS = [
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
    "ignore",
]

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("quote_asset_volume", T.DoubleType()),
        T.StructField("num_trades", T.LongType()),
        T.StructField("taker_buy_base", T.DoubleType()),
        T.StructField("taker_buy_quote", T.DoubleType()),
        T.StructField("ignore", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

PRICE_DECIMAL = T.DecimalType(18, 6)
VOLUME_DECIMAL = T.DecimalType(24, 8)

# Types of the market fields in the intraday fact.
FACT_TYPES = {
    "open": PRICE_DECIMAL,
    "high": PRICE_DECIMAL,
    "low": PRICE_DECIMAL,
    "close": PRICE_DECIMAL,
    "volume": VOLUME_DECIMAL,
    "quote_asset_volume": VOLUME_DECIMAL,
    "taker_buy_base": VOLUME_DECIMAL,
    "taker_buy_quote": VOLUME_DECIMAL,
    "num_trades": T.IntegerType(),
}

WAREHOUSE_TABLES = [
    "dim_symbol",
    "dim_date",
    "dim_datetime",
    "dim_season",
    "fact_ohlcv",
    "fact_ohlcv_daily",
]
