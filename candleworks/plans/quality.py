"""Quality jobs: defect counters, gaps, the ingest gate and the file audit."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import quality
from candleworks.plans.inputs import all_candles, raw_candles
from candleworks.session import new_run_dir
from candleworks.sources.candle_files import NoCandleFiles, normalize_candles, of_interval

log = logging.getLogger(__name__)


class AuditFailed(RuntimeError):
    """Raised by an enforcing audit when at least one file has a critical defect."""


def count_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Null or NaN cells in the required candle columns, per symbol."""
    return quality.count_missing_values(all_candles(spark, folder))


def count_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Candle rows beyond the first per symbol and open time."""
    return quality.count_duplicate_keys(all_candles(spark, folder))


def count_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candle rows with a negative market field, per symbol."""
    return quality.count_negative_rows(all_candles(spark, folder))


def count_invalid_ohlc_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candles whose high or low contradicts the other prices, per symbol."""
    return quality.count_invalid_ohlc_rows(all_candles(spark, folder))


def find_mixed_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """Candle files holding more than one symbol."""
    return quality.find_mixed_symbol_files(all_candles(spark, folder))


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-candle gaps per symbol and interval."""
    return quality.find_gaps(all_candles(spark, folder))


def shared_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """30-minute gaps shared exactly by two or more symbols (outages)."""
    return quality.shared_gaps(find_gaps(spark, folder))


def series_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and time range per symbol."""
    return quality.series_overview(all_candles(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file quality report with the gap list."""
    return quality.quality_report(all_candles(spark, folder))


def symbol_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counters and gaps of each symbol's 30-minute series over all its files."""
    rows = of_interval(raw_candles(spark, folder), "30m")
    return quality.symbol_quality_report(normalize_candles(rows, keep_ignore=True))


def enforce_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file decision of the ingest gate, with reasons."""
    return quality.enforce_quality_gate(raw_candles(spark, folder))


def audit_candle_files(
    spark: SparkSession,
    folder: str,
    interval: str = "30m",
    enforce: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Audit every candle file of one interval and report critical defects and gaps.

    The report is written once, to a new folder for this run under ``target``
    or the shared checkpoint folder, and returned from there, so every file
    is reported before the run can fail.  With ``enforce`` the call raises
    :class:`AuditFailed` when any file did not pass; gaps are logged as
    warnings and never fail a file.  Raises
    :class:`~candleworks.sources.candle_files.NoCandleFiles` when no file of
    the interval exists.
    """
    rows = of_interval(raw_candles(spark, folder), interval)
    summary = quality.audit_summary(normalize_candles(rows))
    path = new_run_dir(spark, "audit", target)
    summary.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(summary.schema).parquet(path)
    stats = written.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_if(F.col("gap_count") > 0).alias("with_gaps"),
        F.sum("missing_candles").alias("missing"),
    ).first()
    if stats["files"] == 0:
        raise NoCandleFiles(f"no candle file of interval {interval!r}")
    if stats["with_gaps"]:
        log.warning("%d files lack %d candles; gaps by file are in %s", stats["with_gaps"], stats["missing"], path)
    if enforce and stats["failed"]:
        raise AuditFailed(f"{stats['failed']} of {stats['files']} candle files failed the audit; report in {path}")
    return written
