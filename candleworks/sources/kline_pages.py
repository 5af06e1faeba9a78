"""Raw pages of the candle API and the requests that fetch them.

A page body is a JSON array of candle arrays with twelve positional fields
(open time in epoch milliseconds, open, high, low, close, volume, close time,
quote volume, trades, taker base volume, taker quote volume, ignore).  Prices
and volumes arrive as text.  Pages are decoded with ``from_json`` into
``array<array<string>>`` and checked with higher-order functions, so a page
is handled inside one task without exploding it first.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions import from_epoch_millis, interval_micros, normalized_symbol, step_micros
from candleworks.schemas import KLINE_FIELDS

PAGE_SCHEMA = "array<array<string>>"

# Positions of the nine market fields inside a candle array.
MARKET_POSITIONS = [1, 2, 3, 4, 5, 7, 8, 9, 10]

# Text of a plain decimal number, optionally signed, with an optional exponent
# and surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

DEFAULT_PAGE_SIZE = 1000


def parsed_body(body: str = "body") -> Column:
    """The page body as an array of candle arrays (NULL when it is not a JSON array)."""
    return F.from_json(F.col(body), PAGE_SCHEMA)


def cell_number(cell: Column) -> Column:
    """A cell as a finite double, or NULL when it is NULL, empty, not a number, NaN or infinite."""
    value = F.when(cell.rlike(NUMBER_PATTERN), F.trim(cell).cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _cell(arr: Column, pos: int) -> Column:
    return F.try_element_at(arr, F.lit(pos + 1))


def page_parse_errors(arrays: Column) -> Column:
    """Market cells of a page, over all its arrays, that are not finite numbers."""

    def per_array(acc, a):
        bad = F.lit(0)
        for pos in MARKET_POSITIONS:
            bad = bad + cell_number(_cell(a, pos)).isNull().cast("long")
        return acc + bad

    return F.aggregate(F.coalesce(arrays, F.array().cast(PAGE_SCHEMA)), F.lit(0).cast("long"), per_array)


def coerce_numeric_fields(pages: DataFrame) -> DataFrame:
    """Per status-200 page: candle arrays and market cells that do not convert to a finite number."""
    ok = pages.filter(F.col("status") == 200).withColumn("_arr", parsed_body())
    return ok.select(
        "page_id",
        F.coalesce(F.size("_arr"), F.lit(0)).cast("long").alias("candles"),
        page_parse_errors(F.col("_arr")).alias("numeric_parse_errors"),
    )


def decode_kline_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed candle rows of status-200 pages, one per array, with page_id and position.

    Unusable cells become NULL; nothing is removed, so repeated pages give
    repeated candles.  Columns named in ``keep`` are carried from the page.
    """
    keep = keep or []
    ok = pages.filter(F.col("status") == 200).select(
        "page_id", "symbol", *keep, F.posexplode(parsed_body()).alias("pos", "a")
    )
    a = F.col("a")

    def millis(pos: int) -> Column:
        ms = cell_number(_cell(a, pos))
        return from_epoch_millis(F.when(ms == F.floor(ms), ms.cast("long")))

    def number(pos: int) -> Column:
        return cell_number(_cell(a, pos))

    trades = number(8)
    return ok.select(
        "page_id",
        F.col("pos").cast("int"),
        F.lower(F.trim("symbol")).alias("symbol"),
        millis(0).alias("open_time"),
        number(1).alias("open"),
        number(2).alias("high"),
        number(3).alias("low"),
        number(4).alias("close"),
        number(5).alias("volume"),
        millis(6).alias("close_time"),
        number(7).alias("quote_asset_volume"),
        F.when(trades == F.floor(trades), trades.cast("long")).alias("num_trades"),
        number(9).alias("taker_buy_base"),
        number(10).alias("taker_buy_quote"),
        _cell(a, 11).alias("ignore"),
        *keep,
    )


def plan_windows(series: DataFrame, start: str, end: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Independent page requests covering [start, end) for each ``symbol`` and ``interval``, without overlap.

    ``start`` and ``end`` are UTC dates; each page spans ``page_size``
    candles.  Symbols are trimmed and upper-cased, and each series is planned
    once.  Pages are generated by ``sequence``, so the plan is built in
    parallel and any number of tasks can fetch it.
    """
    start_ms = pd.Timestamp(start, tz="UTC").value // 1_000_000
    end_ms = pd.Timestamp(end, tz="UTC").value // 1_000_000
    if end_ms <= start_ms:
        raise ValueError(f"empty backfill range: {start} to {end}")
    span = (step_micros("interval") / 1000 * page_size).cast("long")
    names = series.select(normalized_symbol("symbol").alias("symbol"), "interval").where("symbol is not null").distinct()
    pages = names.select(
        "symbol",
        "interval",
        span.alias("span"),
        F.explode(F.sequence(F.lit(start_ms), F.lit(end_ms - 1), span)).alias("page_start_ms"),
    )
    last = F.least(F.col("page_start_ms") + F.col("span"), F.lit(end_ms)) - 1
    return pages.select("symbol", "interval", "page_start_ms", last.alias("page_end_ms"))


def plan_kline_requests(
    symbols: DataFrame,
    interval: str = "30m",
    start: str = "2022-11-01",
    end: str = "2025-11-01",
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Page requests of one interval for every symbol (see :func:`plan_windows`)."""
    interval_micros(interval)  # refuses an interval that no request can have
    return plan_windows(symbols.select("symbol", F.lit(interval).alias("interval")), start, end, page_size)


WINDOW = ["symbol", "interval", "page_start_ms"]


def plan_retry_requests(windows: DataFrame, pages: DataFrame) -> DataFrame:
    """The planned windows without a good page, and how their requests failed so far.

    A page is good if its status is 200, even when it is empty.  Adds
    ``failed_requests`` and ``last_status``, 0 and null for a window that was
    never requested.
    """
    answered = pages.select(
        normalized_symbol("symbol").alias("symbol"),
        "interval",
        F.col("start_ms").alias("page_start_ms"),
        "status",
        F.struct("fetched_at", "page_id").alias("at"),
    )
    outcome = answered.groupBy(*WINDOW).agg(
        F.max(F.col("status") == 200).alias("good"),
        F.count_if(F.col("status") != 200).alias("failed_requests"),
        F.max_by("status", "at").alias("last_status"),
    )
    open_windows = windows.join(outcome, WINDOW, "left").where("good is null or not good")
    return open_windows.select(
        *WINDOW, "page_end_ms", F.coalesce("failed_requests", F.lit(0)).cast("long").alias("failed_requests"), "last_status"
    )


def backfill_klines(
    requests: DataFrame,
    fetch_page: Callable[[str, str, int, int, int], tuple[int, str]],
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Fetch every planned page and return them as raw pages.

    ``fetch_page(symbol, interval, start_ms, end_ms, limit)`` returns
    ``(status, body)``; it is the transport, injected so that pacing, retries
    and credentials stay outside the job.  The number of partitions of
    ``requests`` bounds how many requests run at once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, body = fetch_page(row.symbol, row.interval, int(row.page_start_ms), int(row.page_end_ms), page_size)
                out.append(
                    {
                        "symbol": row.symbol,
                        "interval": row.interval,
                        "start_ms": int(row.page_start_ms),
                        "end_ms": int(row.page_end_ms),
                        "row_limit": page_size,
                        "status": int(status),
                        "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "body": body,
                    }
                )
            yield pd.DataFrame(
                out, columns=["symbol", "interval", "start_ms", "end_ms", "row_limit", "status", "fetched_at", "body"]
            )

    schema = "symbol string, interval string, start_ms long, end_ms long, row_limit int, status int, fetched_at timestamp_ntz, body string"
    fetched = requests.mapInPandas(run, schema)
    return fetched.withColumn(
        "page_id", F.xxhash64("symbol", "interval", "start_ms", "fetched_at")
    )


def page_last_open_ms(arrays: Column) -> Column:
    """Largest open time (position 0) over a page's arrays, NULL for an empty page."""
    times = F.transform(arrays, lambda a: cell_number(_cell(a, 0)).cast("long"))
    return F.array_max(times)


def resume_backfill_cursor(pages: DataFrame) -> DataFrame:
    """Where each symbol's download resumes after a stop, and whether it had finished."""
    ok = pages.filter(F.col("status") == 200).withColumn("_arr", parsed_body())
    per_page = ok.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        "interval",
        "start_ms",
        page_last_open_ms(F.col("_arr")).alias("last_ms"),
        (F.coalesce(F.size("_arr"), F.lit(0)) == 0).alias("empty"),
    )
    per_series = per_page.groupBy("symbol", "interval").agg(
        F.max("last_ms").alias("last_open_ms"),
        F.min("start_ms").alias("first_start_ms"),
        F.max(F.when(F.col("empty"), F.col("start_ms"))).alias("last_empty_start"),
    )
    finished = F.col("last_empty_start").isNotNull() & (
        F.col("last_open_ms").isNull() | (F.col("last_empty_start") > F.col("last_open_ms"))
    )
    return per_series.select(
        "symbol",
        "interval",
        F.col("last_open_ms").cast("long"),
        F.coalesce(F.col("last_open_ms") + 1, F.col("first_start_ms")).cast("long").alias("next_start_ms"),
        finished.alias("finished"),
    )


def fetch_request_summary(pages: DataFrame) -> DataFrame:
    """Requests, errors, retries, empty pages, candles and fetch times per symbol and interval.

    Candles count one page per start (the latest fetched), so retried pages
    are not counted twice.
    """
    rows = pages.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        "interval",
        "start_ms",
        "status",
        "fetched_at",
        "page_id",
        F.coalesce(F.size(parsed_body()), F.lit(0)).alias("size"),
    )
    ok = F.col("status") == 200
    per_start = rows.groupBy("symbol", "interval", "start_ms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~ok).alias("errors"),
        F.count_if(ok).alias("ok_pages"),
        F.count_if(ok & (F.col("size") == 0)).alias("empty_pages"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id", "size")))["size"].alias("candles"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_start.groupBy("symbol", "interval").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("errors").cast("long").alias("errors"),
        F.sum(F.greatest(F.col("ok_pages") - 1, F.lit(0))).cast("long").alias("retries"),
        F.sum("empty_pages").cast("long").alias("empty_pages"),
        F.coalesce(F.sum("candles"), F.lit(0)).cast("long").alias("candles"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages, keeping only the latest fetch of each (symbol, interval, start_ms).

    The pages are chosen by their narrow columns, so no body is sorted.
    """
    ok = pages.filter(F.col("status") == 200)
    latest = ok.groupBy(normalized_symbol("symbol").alias("series"), "interval", "start_ms").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return ok.join(latest.select("page_id"), "page_id", "left_semi")


__all__ = [
    "KLINE_FIELDS",
    "backfill_klines",
    "coerce_numeric_fields",
    "decode_kline_pages",
    "fetch_request_summary",
    "latest_pages",
    "plan_kline_requests",
    "plan_retry_requests",
    "plan_windows",
    "resume_backfill_cursor",
]
