"""Data-quality counters, gap detection and the load gate.

Counters are computed in two grouped passes: the first groups rows by their
key (file or symbol, symbol, open time), which is where repeated keys are
found; the second folds those key groups into one row per file or symbol.
Gap detection orders distinct open times inside fixed-width time buckets of
each series and then joins neighbouring buckets, so no window ever holds a
whole series: a symbol with a third of all candles still spreads over many
tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import epoch_micros, normalized_symbol, step_micros
from candleworks.schemas import KLINE_FIELDS, MARKET_COLUMNS, REQUIRED_COLUMNS
from candleworks.sources.kline_pages import cell_number

# Grid steps per gap-detection bucket: bounds the rows one window partition
# sorts, independent of how long a series is.
BUCKET_STEPS = 4096

# Bucket width for series whose interval cannot be parsed (one day).
FALLBACK_BUCKET_MICROS = 86_400_000_000

# Reasons the ingest gate can give, in sorted order.
GATE_REASONS = ["duplicate_key", "invalid_ohlc", "missing_value", "mixed_symbols", "negative_value"]

GAP_STRUCT = "array<struct<after:timestamp_ntz,before:timestamp_ntz,missing_candles:bigint>>"


def _missing_cells(columns: list[str]) -> Column:
    """Number of NULL cells among ``columns`` of a normalized row (NaN already NULL)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def negative_flag() -> Column:
    """True when any non-null market field is below zero."""
    flag = F.lit(False)
    for c in MARKET_COLUMNS:
        flag = flag | F.coalesce(F.col(c) < 0, F.lit(False))
    return flag


def invalid_ohlc_flag() -> Column:
    """True when high is below the largest other price or low above the smallest.

    ``greatest`` and ``least`` skip NULLs, and a comparison with a NULL high
    or low is not a violation.
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    high_bad = F.coalesce(h < F.greatest(o, c, lo), F.lit(False))
    low_bad = F.coalesce(lo > F.least(o, c, h), F.lit(False))
    return high_bad | low_bad


def with_defects(candles: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per-row defect counts of a normalized candle table."""
    return candles.withColumns(
        {
            "missing_cells": _missing_cells(required),
            "parse_errors": _missing_cells(MARKET_COLUMNS),
            "negative": negative_flag(),
            "invalid_ohlc": invalid_ohlc_flag(),
        }
    )


def count_missing_values(candles: DataFrame) -> DataFrame:
    """Null or NaN cells in the eleven required columns, per symbol."""
    return candles.groupBy("symbol").agg(
        F.sum(_missing_cells(REQUIRED_COLUMNS)).cast("long").alias("missing_values")
    )


def count_duplicate_keys(candles: DataFrame) -> DataFrame:
    """Rows beyond the first per (symbol, open_time); NULL times count as one value."""
    per_key = candles.groupBy("symbol", "open_time").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("symbol").agg(F.sum(F.col("n") - 1).cast("long").alias("duplicates"))


def count_negative_rows(candles: DataFrame) -> DataFrame:
    """Rows with any non-null market field below zero, per symbol."""
    return candles.groupBy("symbol").agg(F.count_if(negative_flag()).alias("negative_rows"))


def count_invalid_ohlc_rows(candles: DataFrame) -> DataFrame:
    """Rows whose high or low contradicts the other prices, per symbol."""
    return candles.groupBy("symbol").agg(F.count_if(invalid_ohlc_flag()).alias("invalid_ohlc_rows"))


def find_mixed_symbol_files(candles: DataFrame) -> DataFrame:
    """Files holding two or more distinct symbols after upper-casing."""
    per_file = candles.groupBy("file_name").agg(
        F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("rows")
    )
    return per_file.filter(F.col("symbols") >= 2)


def series_overview(candles: DataFrame, by: str = "symbol") -> DataFrame:
    """Row count and first and last non-null open time per symbol (or file)."""
    return candles.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("open_time").alias("start"),
        F.max("open_time").alias("end"),
    )


def with_time_bucket(df: DataFrame, step_col: str = "step_us") -> DataFrame:
    """Add ``bucket``: open time divided into blocks of BUCKET_STEPS interval steps."""
    width = F.coalesce(F.col(step_col) * BUCKET_STEPS, F.lit(FALLBACK_BUCKET_MICROS))
    return df.withColumn("bucket", F.floor(epoch_micros("open_time") / width))


def neighbour_gaps(times: DataFrame, keys: list[str], step_col: str = "step_us") -> DataFrame:
    """Gaps between neighbouring distinct open times of each series.

    ``times`` holds ``keys``, ``bucket`` (see :func:`with_time_bucket`),
    ``open_time`` and the series' step in microseconds; rows may repeat and
    should already be clustered by ``keys`` and ``bucket``.  Neighbours
    inside a bucket come from a window over that bucket only; neighbours
    across buckets from the first and last time of consecutive non-empty
    buckets.  One row per pair further apart than the step.
    """
    distinct = times.filter(F.col("open_time").isNotNull() & F.col(step_col).isNotNull()).select(
        *keys, "bucket", "open_time", step_col
    ).distinct()
    bucket = Window.partitionBy(*keys, "bucket")
    ordered = distinct.select(
        *keys,
        "bucket",
        "open_time",
        step_col,
        F.lag("open_time").over(bucket.orderBy("open_time")).alias("prev"),
        F.max("open_time").over(bucket).alias("bucket_last"),
    )
    inside = ordered.filter(F.col("prev").isNotNull()).select(
        *keys, F.col("prev").alias("after"), F.col("open_time").alias("before"), step_col
    )
    edges = ordered.filter(F.col("prev").isNull())
    across = edges.select(
        *keys,
        F.lag("bucket_last").over(Window.partitionBy(*keys).orderBy("bucket")).alias("after"),
        F.col("open_time").alias("before"),
        step_col,
    )
    pairs = inside.unionByName(across).filter(F.col("after").isNotNull())
    diff = epoch_micros("before") - epoch_micros("after")
    return pairs.filter(diff > F.col(step_col)).select(
        *keys,
        "after",
        "before",
        (F.floor(diff / F.col(step_col)) - 1).cast("long").alias("missing_candles"),
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Every pair of neighbouring candles further apart than the interval, per symbol and interval."""
    keys = ["symbol", "interval"]
    times = candles.filter(F.col("open_time").isNotNull()).select(
        *keys, "open_time", step_micros("interval").alias("step_us")
    )
    times = with_time_bucket(times).repartition(*keys, "bucket")
    return neighbour_gaps(times, keys)


def shared_gaps(gaps: DataFrame, interval: str = "30m", min_symbols: int = 2) -> DataFrame:
    """Gaps that at least ``min_symbols`` symbols share exactly (same after and before)."""
    return (
        gaps.filter(F.col("interval") == interval)
        .groupBy("after", "before")
        .agg(
            F.max("missing_candles").alias("missing_candles"),
            F.count_distinct("symbol").alias("symbols"),
        )
        .filter(F.col("symbols") >= min_symbols)
    )


def _counters_and_gaps(
    candles: DataFrame, by: str = "file_name", required: list[str] = REQUIRED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Counters of each candle file, or of each symbol, and its gaps in long form.

    One shuffle clusters rows by file and time bucket; the key groups, the
    counters and the gaps all come from it.
    """
    rows = with_defects(candles, required).withColumn("step_us", step_micros("interval"))
    rows = with_time_bucket(rows).repartition(by, "bucket")
    keyed = rows.groupBy(*dict.fromkeys([by, "bucket", "symbol", "open_time"])).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("missing_cells").alias("missing_cells"),
        F.sum("parse_errors").alias("parse_errors"),
        F.count_if("negative").alias("negative"),
        F.count_if("invalid_ohlc").alias("invalid_ohlc"),
        F.max("step_us").alias("step_us"),
    )
    counters = keyed.groupBy(by).agg(
        F.sum("n").cast("long").alias("rows"),
        F.min("open_time").alias("start"),
        F.max("open_time").alias("end"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicates"),
        F.sum("missing_cells").cast("long").alias("missing_values"),
        F.sum("parse_errors").cast("long").alias("numeric_parse_errors"),
        F.sum("negative").cast("long").alias("negative_rows"),
        F.sum("invalid_ohlc").cast("long").alias("invalid_ohlc_rows"),
    )
    return counters, neighbour_gaps(keyed, [by])


def _with_gap_lists(counters: DataFrame, gaps: DataFrame, by: str) -> DataFrame:
    lists = gaps.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("after", "before", "missing_candles"))).alias("gaps"))
    return counters.join(lists, by, "left").withColumn("gaps", F.coalesce("gaps", F.array().cast(GAP_STRUCT)))


def symbol_quality_report(candles: DataFrame) -> DataFrame:
    """Defect counters and gaps of each symbol's whole series, whatever files hold it.

    ``candles`` is the normalized table of one interval with its ``ignore``
    field.  Missing values are counted in every field of a downloaded candle.
    """
    counters, gaps = _counters_and_gaps(candles, "symbol", [*KLINE_FIELDS, "symbol"])
    return _with_gap_lists(counters, gaps, "symbol").select(
        "symbol", "duplicates", "missing_values", "numeric_parse_errors", "negative_rows", "invalid_ohlc_rows", "gaps"
    )


def quality_report(candles: DataFrame) -> DataFrame:
    """Per candle file: rows, time range, five defect counters and the sorted gap list.

    ``candles`` is the normalized table of all files.  The gap list of a file
    is collected into one array because the report's schema asks for it; the
    long form is :func:`find_gaps`.
    """
    report = _with_gap_lists(*_counters_and_gaps(candles), "file_name")
    return report.select(
        F.col("file_name").alias("file"),
        "rows",
        "start",
        "end",
        "duplicates",
        "missing_values",
        "numeric_parse_errors",
        "negative_rows",
        "invalid_ohlc_rows",
        "gaps",
    )


def audit_summary(candles: DataFrame) -> DataFrame:
    """Critical-defect total, gap count and missing candles per candle file."""
    per_file, gaps = _counters_and_gaps(candles)
    gap_counts = gaps.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("gap_count"), F.sum("missing_candles").alias("missing_candles")
    )
    critical = (
        F.col("duplicates")
        + F.col("missing_values")
        + F.col("numeric_parse_errors")
        + F.col("negative_rows")
        + F.col("invalid_ohlc_rows")
    )
    return per_file.join(gap_counts, "file_name", "left").select(
        F.col("file_name").alias("file"),
        "rows",
        "start",
        "end",
        critical.alias("critical"),
        F.coalesce("gap_count", F.lit(0).cast("long")).alias("gap_count"),
        F.coalesce("missing_candles", F.lit(0).cast("long")).alias("missing_candles"),
        (critical == 0).alias("passed"),
    )


def enforce_quality_gate(raw: DataFrame) -> DataFrame:
    """Per candle file, whether the ingest profile accepts it and the sorted reasons why not.

    A file fails on a missing required column or cell (NULL or NaN), a
    repeated (symbol as written, open_time), a negative market field, an
    invalid high or low, or more than one symbol after upper-casing.  Gaps
    never fail a file.
    """
    absent = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    for c in absent:
        if c != "symbol":
            raw = raw.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "open_time" else "double"))
    cells = []
    for c in REQUIRED_COLUMNS:
        if c not in raw.columns:
            continue
        dtype = dict(raw.dtypes)[c]
        col = F.col(c)
        cells.append(col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull())
    missing_any = F.lit(bool(absent))
    for cell in cells:
        missing_any = missing_any | cell
    clean = raw
    for c in ("open", "high", "low", "close"):
        if c in clean.columns:
            clean = clean.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    flags = clean.select(
        "file_name",
        F.col("symbol").alias("raw_symbol"),
        normalized_symbol("symbol").alias("symbol"),
        "open_time",
        missing_any.alias("missing"),
        negative_flag().alias("negative"),
        invalid_ohlc_flag().alias("invalid"),
    )
    keyed = flags.groupBy("file_name", "raw_symbol", "open_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("symbol").alias("symbol"),
        F.max("missing").alias("missing"),
        F.max("negative").alias("negative"),
        F.max("invalid").alias("invalid"),
    )
    per_file = keyed.groupBy("file_name").agg(
        F.max(F.col("n") > 1).alias("duplicate_key"),
        F.max("invalid").alias("invalid_ohlc"),
        F.max("missing").alias("missing_value"),
        (F.count_distinct("symbol") > 1).alias("mixed_symbols"),
        F.max("negative").alias("negative_value"),
    )
    reasons = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in GATE_REASONS]), lambda x: x.isNotNull()
    )
    return per_file.select(
        "file_name", (F.size(reasons) == 0).alias("passed"), reasons.alias("reasons")
    )


class QualityError(ValueError):
    """Raised by :func:`enforce_quality` and strict numeric coercion."""


def coerce_numeric(df: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Convert text market fields to double (``num_trades`` to bigint).

    Text that is not a finite decimal number becomes NULL and is counted in
    ``numeric_parse_errors`` (together with cells that were NULL already).  In
    strict mode a non-null cell that does not convert raises
    :class:`QualityError`; the check is one aggregate over the input.
    """
    if strict:
        bad = df.agg(
            *[F.count_if(F.col(c).isNotNull() & cell_number(F.col(c).cast("string")).isNull()).alias(c) for c in columns]
        ).first()
        failing = [c for c in columns if bad[c]]
        if failing:
            raise QualityError(f"text that is not a number in {failing}")
    out = df
    errors = F.lit(0)
    for c in columns:
        value = cell_number(F.col(c).cast("string"))
        value = value.cast("long") if c == "num_trades" else value
        errors = errors + value.isNull().cast("int")
        out = out.withColumn(c, value)
    return out.withColumn("numeric_parse_errors", errors)


# Candle fields a downloaded series must carry, in API order (close_time included).
DOWNLOAD_FIELDS = KLINE_FIELDS[:-1]

# Reasons a downloaded series is rejected, in sorted order.
FETCH_REASONS = ["duplicate_key", "invalid_ohlc", "missing_value", "negative_value", "no_candles"]


def validate_series(candles: DataFrame, series: DataFrame) -> DataFrame:
    """Per downloaded series (symbol, interval): passed flag and sorted reasons.

    A series fails with no candle, a repeated open time, a NULL or
    unconvertible value among the first eleven fields, an invalid high or low
    or a negative market field.  ``series`` lists every series that was
    requested, so one whose pages held no candle still gets a row.
    """
    missing = F.lit(False)
    for c in DOWNLOAD_FIELDS:
        missing = missing | F.col(c).isNull()
    per_time = candles.groupBy("symbol", "interval", "open_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(missing).alias("missing"),
        F.max(invalid_ohlc_flag()).alias("invalid"),
        F.max(negative_flag()).alias("negative"),
    )
    per_series = per_time.groupBy("symbol", "interval").agg(
        F.max(F.col("n") > 1).alias("duplicate_key"),
        F.max("invalid").alias("invalid_ohlc"),
        F.max("missing").alias("missing_value"),
        F.max("negative").alias("negative_value"),
        F.sum("n").alias("rows"),
    )
    joined = series.join(per_series, ["symbol", "interval"], "left").withColumn(
        "no_candles", F.coalesce(F.col("rows"), F.lit(0)) == 0
    )
    flags = {r: F.coalesce(F.col(r), F.lit(False)) for r in FETCH_REASONS}
    reasons = F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in FETCH_REASONS]), lambda x: x.isNotNull())
    return joined.select("symbol", "interval", (F.size(reasons) == 0).alias("passed"), reasons.alias("reasons"))


def enforce_quality(df: DataFrame, profile: str = "ingest", series: DataFrame | None = None) -> DataFrame:
    """Gate candles by one of three profiles and raise when anything fails.

    * ``ingest`` - raw candle files: :func:`enforce_quality_gate` per file.
    * ``audit`` - normalized candles: :func:`quality_report` per file; a file
      with any critical defect fails.
    * ``fetch`` - decoded downloads with ``symbol`` and ``interval``:
      :func:`validate_series` per series (``series`` lists the requested
      series; by default the ones present).

    The raised :class:`QualityError` counts the failing units and names the first
    ten; gaps never fail.  Returns the decision table when everything passed.
    """
    if profile == "ingest":
        table, key = enforce_quality_gate(df), "file_name"
    elif profile == "audit":
        table, key = audit_summary(df), "file"
    elif profile == "fetch":
        requested = series if series is not None else df.select("symbol", "interval").distinct()
        table, key = validate_series(df, requested), "symbol"
    else:
        raise ValueError(f"unknown quality profile {profile!r}")
    failed = table.filter(~F.col("passed"))
    first = [r[key] for r in failed.select(key).orderBy(key).limit(10).collect()]
    if first:
        raise QualityError(f"{failed.count()} failed the {profile} checks, first: {first}")
    return table
