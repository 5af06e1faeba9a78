"""Acquisition jobs: plan and run API requests, decode landed pages, write candle datasets."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions import file_interval, normalized_symbol
from candleworks.operators.quality import DOWNLOAD_FIELDS, find_gaps, validate_series
from candleworks.session import materialize, new_run_dir
from candleworks.sources import kline_pages
from candleworks.sources.candle_files import read_candle_datasets, write_candle_datasets
from candleworks.sources.loads import read_if_exists, write_table
from candleworks.sources.tables import read_table

log = logging.getLogger(__name__)

SERIES = ["symbol", "interval"]

LANDED_PAGE = (
    "page_id long, symbol string, interval string, start_ms long, end_ms long, row_limit int, status int,"
    " fetched_at timestamp_ntz, body string"
)

# Range of the backfill whose missing windows are asked for again.
BACKFILL_START, BACKFILL_END = "2025-09-01", "2025-11-01"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kline_pages")


def decode_kline_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed candle rows of the landed API pages."""
    return kline_pages.decode_kline_pages(_pages(spark, folder))


def coerce_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, market cells that do not convert to a finite number."""
    return kline_pages.coerce_numeric_fields(_pages(spark, folder))


def plan_kline_requests(
    spark: SparkSession,
    folder: str,
    interval: str = "30m",
    start: str = "2022-11-01",
    end: str = "2025-11-01",
    page_size: int = kline_pages.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Page requests covering the backfill range for every known symbol."""
    symbols = read_table(spark, folder, "dim_symbol")
    return kline_pages.plan_kline_requests(symbols, interval, start, end, page_size)


def resume_backfill_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Where each symbol's stopped download resumes."""
    return kline_pages.resume_backfill_cursor(_pages(spark, folder))


def fetch_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, retries, errors and candles of the backfill per symbol."""
    return kline_pages.fetch_request_summary(_pages(spark, folder))


def plan_retry_requests(
    spark: SparkSession, folder: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    """Request windows of an interrupted backfill that still lack a good page.

    Planned are the series that the backfill asked for and every known pair in 30-minute candles.
    """
    pages = read_table(spark, folder, "backfill_pages")
    known = read_table(spark, folder, "dim_symbol").select("symbol", F.lit("30m").alias("interval"))
    windows = kline_pages.plan_windows(pages.select(*SERIES).union(known), start, end)
    return kline_pages.plan_retry_requests(windows, pages)


def judged_series(
    pages: DataFrame, series: DataFrame | None = None, incomplete: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Candles of the pages that count, and the verdict of every series.

    ``series`` lists the series to judge, by default all that the pages name,
    also those whose requests all failed.  Series in ``incomplete`` fail with
    the reason ``missing_page``.  Pages are decoded once.
    """
    decoded = kline_pages.decode_kline_pages(kline_pages.latest_pages(pages), keep=["interval"])
    decoded = materialize(decoded.withColumn("symbol", F.upper("symbol")))
    if series is None:
        series = pages.select(normalized_symbol("symbol").alias("symbol"), "interval").distinct()
    verdict = validate_series(decoded, series)
    if incomplete is not None:
        marked = verdict.join(incomplete.select(*SERIES, F.lit("missing_page").alias("late")), SERIES, "left")
        reasons = F.when(F.col("late").isNull(), F.col("reasons")).otherwise(F.array_sort(F.array_append("reasons", F.col("late"))))
        verdict = marked.select(*SERIES, (F.col("passed") & F.col("late").isNull()).alias("passed"), reasons.alias("reasons"))
    return decoded, verdict


def _passing(spark: SparkSession, decoded: DataFrame, verdict: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the report of a run under ``root``; returns the passing series, in lower case, and their candles."""
    run = new_run_dir(spark, "series", root)
    verdict = write_table(verdict, run, "series_report")
    failed = verdict.filter("not passed").count()
    if failed:
        log.warning("%d series not written; reasons are in %s", failed, run)
    passed = verdict.filter("passed").select(*SERIES)
    candles = decoded.join(passed, SERIES, "left_semi")
    lower = F.lower("symbol").alias("symbol")
    return passed.select(lower, "interval"), candles.select(lower, "interval", *DOWNLOAD_FIELDS, "ignore")


def _warn_of_gaps(candles: DataFrame) -> None:
    total = find_gaps(candles).agg(F.count(F.lit(1)).alias("gaps"), F.sum("missing_candles").alias("missing")).first()
    if total["gaps"]:
        log.warning("%d gaps with %d missing candles in the written series", total["gaps"], total["missing"])


def write_passing_series(
    spark: SparkSession, pages: DataFrame, root: str, series: DataFrame | None = None, incomplete: DataFrame | None = None
) -> DataFrame:
    """Decode pages, report every series and write the passing ones as candle datasets under ``root/candles``.

    Returns the written candles read back.  See :func:`judged_series` for ``series`` and ``incomplete``.
    """
    passed, candles = _passing(spark, *judged_series(pages, series, incomplete), root)
    write_candle_datasets(candles, f"{root}/candles")
    written = read_candle_datasets(spark, f"{root}/candles", [*DOWNLOAD_FIELDS, "ignore"]).join(passed, SERIES, "left_semi")
    _warn_of_gaps(written)
    return written.select(*SERIES, *DOWNLOAD_FIELDS, "ignore")


def fetch_candles_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write and return the verdict of each series of both backfills: accepted or not, and why not."""
    pages = _pages(spark, folder).unionByName(read_table(spark, folder, "backfill_pages"))
    return write_table(judged_series(pages)[1], new_run_dir(spark, "series", target), "series_report")


def fetch_candles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole download job over landed pages: decode, validate each series, write candle datasets.

    Error pages and superseded retries are ignored.  Each passing series is
    written as its own candle dataset, replacing the previous one; a failing
    series is reported with its reasons and written nowhere.  Gaps are
    logged as warnings.  Returns the written candles read back.
    """
    return write_passing_series(spark, _pages(spark, folder), target or new_run_dir(spark, "fetch"))


def run_backfill(
    requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], target: str, batches: int = 4
) -> DataFrame:
    """Whole backfill run: request every planned window that lacks a good page and write the complete, valid series.

    ``requests`` are planned windows (see :func:`kline_pages.plan_windows`).
    ``fetch`` turns windows into raw pages, for instance by
    :func:`kline_pages.backfill_klines` with an HTTP client.  Good pages are
    landed under ``target/pages`` before anything reads them, in ``batches``,
    so that a stopped run keeps those it has and the next one asks only for the
    others.  A failed request fails its series until a later run succeeds.
    Returns the candles of the series written.
    """
    spark = requests.sparkSession
    path = f"{target.rstrip('/')}/pages"
    landed = read_if_exists(spark, path, LANDED_PAGE)
    missing = requests if landed is None else kline_pages.plan_retry_requests(requests, landed).select(*requests.columns)
    missing = materialize(missing)
    for batch in range(batches):
        windows = missing.where(F.pmod(F.xxhash64(*kline_pages.WINDOW), F.lit(batches)) == batch)
        good = fetch(windows).where("status = 200")
        good.select(*[F.col(f.split()[0]) for f in LANDED_PAGE.split(", ")]).write.mode("append").parquet(path)
    landed = spark.read.schema(LANDED_PAGE).parquet(path)
    series = requests.select(*SERIES).distinct()
    incomplete = kline_pages.plan_retry_requests(requests, landed).select(*SERIES).distinct()
    asked = landed.join(series, SERIES, "left_semi")
    return write_passing_series(spark, asked, target, series, incomplete)


def write_candle_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the candle table as one dataset per interval and symbol, then read it back.

    A rewritten (interval, symbol) group replaces its earlier data; other
    groups stay as they were.
    """
    root = target or f"{new_run_dir(spark, 'candles')}/candles"
    rows = read_table(spark, folder, "candles").select(
        file_interval("file_name").alias("interval"), F.lower(F.trim("symbol")).alias("symbol"), *DOWNLOAD_FIELDS
    )
    write_candle_datasets(rows, root)
    return read_candle_datasets(spark, root, DOWNLOAD_FIELDS).select("interval", "symbol", *DOWNLOAD_FIELDS)


def update_candle_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole incremental download job: merge freshly fetched candles into the candle datasets.

    The datasets lie under ``target/candles``; the first run makes them from
    the folder's candle table.  A fetched candle replaces all rows of its series
    and time, everything else stays, and only series with fetched candles are
    written.  Failing series are reported and change nothing.  Returns all
    datasets after the merge.
    """
    run = target or new_run_dir(spark, "update")
    root = f"{run}/candles"
    columns = ["interval", "symbol", *DOWNLOAD_FIELDS]
    if read_if_exists(spark, root, "symbol string") is None:
        write_candle_files(spark, folder, root)
    series, fetched = _passing(spark, *judged_series(_pages(spark, folder)), run)
    earlier = read_candle_datasets(spark, root, DOWNLOAD_FIELDS).join(series, SERIES, "left_semi")
    kept = earlier.join(fetched.select(*SERIES, "open_time"), [*SERIES, "open_time"], "left_anti")
    # Written and checked for gaps, so it is computed once.
    merged = materialize(kept.select(*columns).unionByName(fetched.select(*columns)))
    write_candle_datasets(merged, root)
    _warn_of_gaps(merged)
    return read_candle_datasets(spark, root, DOWNLOAD_FIELDS).select(*columns)
