"""Returns and risk on daily closes.

The panel operators work on daily data (one row per symbol and date), whose
size grows with symbols times days, never with the candle count.  Windows
partition by symbol and order by date; a symbol's history of a few thousand
days is a small window partition even when that symbol holds most candles.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import finite_or_null, ratio

# Probabilities reported by approx_return_quantiles.
DEFAULT_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _by_symbol(order: str = "d") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def align_closes(closes: DataFrame) -> DataFrame:
    """Keep only the dates on which every symbol has a daily close.

    A date survives when its number of closes equals the number of symbols
    with any close; the symbol count is a scalar subquery evaluated once.
    """
    symbols = closes.select(F.count_distinct("symbol")).scalar()
    complete = (
        closes.groupBy("d")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == symbols)
        .select("d")
    )
    return closes.join(complete, "d", "left_semi").select("symbol", "d", "close")


def all_symbols(df: DataFrame) -> list[str] | None:
    """Every symbol in order, for a pivot with one column each; a given list has no upper limit."""
    rows = df.select("symbol").where("symbol is not null").distinct().orderBy("symbol").collect()
    return [r["symbol"] for r in rows] or None


def align_closes_wide(aligned: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Aligned closes as a date-by-symbol table, one column per symbol.

    Pass ``symbols`` to fix the columns; otherwise every symbol has one.
    """
    pivoted = aligned.groupBy("d").pivot("symbol", symbols or all_symbols(aligned))
    return pivoted.agg(F.first("close")).orderBy("d")


def _with_log_return(aligned: DataFrame) -> DataFrame:
    prev = F.lag("close").over(_by_symbol())
    valid = (F.col("close") > 0) & (prev > 0)
    return aligned.withColumn(
        "log_return", F.when(valid, F.log(F.col("close") / prev))
    )


def log_returns(aligned: DataFrame) -> DataFrame:
    """ln(close / previous aligned close) per symbol; the first date has no row.

    Rows are absent when either close is zero or negative.
    """
    return (
        _with_log_return(aligned)
        .filter(F.col("log_return").isNotNull())
        .select("symbol", "d", "log_return")
    )


def normalized_close(aligned: DataFrame) -> DataFrame:
    """Close divided by the symbol's close on its first aligned date."""
    first = F.min_by("close", "d").over(Window.partitionBy("symbol"))
    return aligned.select("symbol", "d", F.try_divide(F.col("close"), first).alias("price_index"))


def risk_summary(aligned: DataFrame, periods_per_year: int = 365) -> DataFrame:
    """Per symbol growth and close-to-close risk over the aligned panel.

    One window pass adds the log returns, one aggregate computes every
    statistic; NULL returns (first date, non-positive closes) are skipped.
    """
    rows = _with_log_return(aligned)
    summary = rows.groupBy("symbol").agg(
        F.try_divide(F.max_by("close", "d"), F.min_by("close", "d")).alias("ending_price_index"),
        F.avg("log_return").alias("mean_daily_log_return"),
        F.stddev_samp("log_return").alias("daily_volatility"),
        F.min("log_return").alias("worst_daily_log_return"),
        F.max("log_return").alias("best_daily_log_return"),
    )
    return summary.select(
        "symbol",
        "ending_price_index",
        "mean_daily_log_return",
        "daily_volatility",
        (F.col("daily_volatility") * math.sqrt(periods_per_year)).alias("annualized_volatility"),
        "worst_daily_log_return",
        "best_daily_log_return",
    )


def rolling_volatility(returns: DataFrame, window: int = 30, periods_per_year: int = 365) -> DataFrame:
    """Sample deviation of the last ``window`` returns times sqrt(periods_per_year).

    The frame counts rows, not days, and the value is NULL until the symbol
    has ``window`` returns.
    """
    frame = _by_symbol().rowsBetween(-(window - 1), 0)
    full = F.count("log_return").over(frame) == window
    vol = F.stddev_samp("log_return").over(frame) * math.sqrt(periods_per_year)
    return returns.select("symbol", "d", F.when(full, vol).alias("rolling_volatility"))


def return_histogram(returns: DataFrame, bins: int = 55) -> DataFrame:
    """Counts of each symbol's returns in ``bins`` equal-width bins over its own range.

    A constant series is widened by 0.5 each way; the maximum falls in the
    last bin and empty bins give 0.  Only per-symbol statistics and the
    per-bin counts are shuffled.
    """
    stats = returns.groupBy("symbol").agg(
        F.min("log_return").alias("lo0"), F.max("log_return").alias("hi0")
    )
    same = F.col("lo0") == F.col("hi0")
    stats = stats.select(
        "symbol",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    position = (F.col("log_return") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins
    counts = (
        returns.join(stats, "symbol")
        .withColumn("bin", F.least(F.lit(bins - 1), F.floor(position)).cast("int"))
        .groupBy("symbol", "bin")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    width = (F.col("hi") - F.col("lo")) / bins
    grid = stats.select(
        "symbol", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(counts, ["symbol", "bin"], "left").select(
        "symbol",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("returns", F.lit(0)).cast("long").alias("returns"),
    )


def approx_return_quantiles(
    returns: DataFrame, probabilities: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of each symbol's returns with Spark's percentile sketch.

    The sketch's rank error is at most n / accuracy, well inside 1% of n at
    the default accuracy, and each answer is one of the symbol's returns.
    """
    probs = probabilities or DEFAULT_PROBABILITIES
    per_symbol = returns.groupBy("symbol").agg(
        F.percentile_approx("log_return", [float(p) for p in probs], accuracy).alias("q"),
        F.count(F.lit(1)).alias("returns"),
    )
    p_array = F.array(*[F.lit(float(p)) for p in probs])
    return per_symbol.select(
        "symbol",
        F.posexplode(F.arrays_zip(p_array.alias("p"), F.col("q").alias("v"))).alias("i", "pv"),
        "returns",
    ).select(
        "symbol",
        F.col("pv.p").alias("p"),
        F.col("pv.v").alias("quantile_value"),
        "returns",
    )


def intraday_metrics(daily: DataFrame) -> DataFrame:
    """(close - open) / open and (high - low) / open per daily bar, NULL when open is zero."""
    return daily.select(
        "symbol",
        "d",
        "open",
        "high",
        "low",
        "close",
        ratio(F.col("close") - F.col("open"), "open").alias("intraday_return"),
        ratio(F.col("high") - F.col("low"), "open").alias("daily_range"),
    )


def period_return(closes: DataFrame) -> DataFrame:
    """Simple return of each close against the same symbol's previous row by date."""
    prev = F.lag("close").over(_by_symbol())
    return closes.select(
        "symbol",
        "d",
        "close",
        prev.alias("prev_close"),
        F.try_divide(F.col("close") - prev, prev).alias("period_return"),
    )


def drawdown_summary(closes: DataFrame) -> DataFrame:
    """Worst loss from a peak in each symbol's daily closes, with its dates.

    ``closes`` holds ``symbol, d, close``; closes that are not finite and above
    zero are ignored.  ``peak_date`` is the first day of the highest close
    before the worst loss, ``trough_date`` the first day of that loss and
    ``recovery_date`` the first later day that reaches the peak again, null if
    none has yet.  A symbol that never falls has a drawdown of 0 and no dates.
    """
    price = finite_or_null("close")
    days = closes.withColumn("close", price).where("close > 0")
    so_far = Window.partitionBy("symbol").orderBy("d")
    # The larger of two structs with equal closes is the one with fewer days, so the first peak counts.
    age = F.datediff("d", F.lit("1970-01-01").cast("date"))
    peaks = days.select("symbol", "d", "close", F.max(F.struct("close", (-age).alias("early"), "d")).over(so_far).alias("peak"))
    loss = (1 - F.col("close") / F.col("peak.close")).alias("loss")
    worst = peaks.groupBy("symbol").agg(F.max(F.struct(loss, (-age).alias("early"), "d", "peak")).alias("worst"))
    fallen = worst.select("symbol", "worst.loss", F.col("worst.d").alias("trough"), "worst.peak")
    later = days.join(fallen, "symbol").where((F.col("d") > F.col("trough")) & (F.col("close") >= F.col("peak.close")))
    recovered = later.groupBy("symbol").agg(F.min("d").alias("recovery"))
    fell = F.col("loss") > 0
    return fallen.join(recovered, "symbol", "left").select(
        "symbol",
        F.col("loss").alias("max_drawdown"),
        F.when(fell, F.col("peak.d")).alias("peak_date"),
        F.when(fell, F.col("trough")).alias("trough_date"),
        F.when(fell, F.col("recovery")).alias("recovery_date"),
    )


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of the daily log returns of every two symbols, over the dates on which both have one.

    ``returns`` are aligned log returns (``symbol, d, log_return``), so symbols
    meet on their dates and no pair is missed; returns that are not finite count
    as absent.  The correlation is null with fewer than two common dates or if
    one of the two returns never changes.
    """
    clean = returns.select("symbol", "d", finite_or_null("log_return").alias("r"))
    known = clean.where("r is not null").select("symbol").distinct()
    days = clean.join(known, "symbol", "left_semi")
    a = days.select("d", F.col("symbol").alias("symbol_a"), F.col("r").alias("a"))
    b = days.select("d", F.col("symbol").alias("symbol_b"), F.col("r").alias("b"))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    pairs = a.join(b, "d").where("symbol_a < symbol_b").select(
        "symbol_a", "symbol_b", F.when(both, F.col("a")).alias("a"), F.when(both, F.col("b")).alias("b")
    )
    found = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count("a").alias("returns"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        (F.min("a") < F.max("a")).alias("a_moves"),
        (F.min("b") < F.max("b")).alias("b_moves"),
    )
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return found.select("symbol_a", "symbol_b", "returns", F.when(F.col("a_moves") & F.col("b_moves"), bounded).alias("correlation"))
