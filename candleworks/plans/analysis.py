"""Analysis jobs over 30-minute candle files: daily bars, aligned risk and calendar patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.operators import calendar, quality, resample, risk
from candleworks.plans.inputs import candles_of, raw_candles
from candleworks.session import materialize, new_run_dir
from candleworks.sources import candle_files
from candleworks.sources.candle_files import normalize_candles, of_interval


def read_candle_files(spark: SparkSession, folder: str, interval: str = "30m") -> DataFrame:
    """All candles of one interval as one long table with upper-case symbols."""
    return candle_files.read_candle_files(raw_candles(spark, folder), interval)


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null close per symbol and UTC day."""
    return resample.daily_close(candles_of(spark, folder))


def daily_closes_once(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes computed once and checkpointed, for jobs that read them several times."""
    return materialize(resample.daily_close(candles_of(spark, folder)))


def daily_bars_once(spark: SparkSession, folder: str) -> DataFrame:
    """Complete daily bars computed once and checkpointed, for jobs that read them several times."""
    return materialize(resample.resample_daily_ohlc(candles_of(spark, folder)))


def align_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes on the dates where every symbol has one."""
    return risk.align_closes(daily_closes_once(spark, folder))


def align_closes_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned daily closes, one row per date and one column per symbol."""
    return risk.align_closes_wide(align_closes(spark, folder))


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close log returns on the aligned panel."""
    return risk.log_returns(align_closes(spark, folder))


def log_returns_once(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned log returns computed once and checkpointed."""
    return materialize(log_returns(spark, folder))


def normalized_close(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned closes divided by each symbol's first aligned close."""
    return risk.normalized_close(align_closes(spark, folder))


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which asset grew most and which was riskiest, over the aligned panel."""
    return risk.risk_summary(align_closes(spark, folder))


def drawdown_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Worst loss from a peak in each symbol's own history of daily closes, with its dates and recovery."""
    return risk.drawdown_summary(daily_closes_once(spark, folder))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each pair of assets moves together: correlation of their aligned log returns."""
    return risk.return_correlations(log_returns_once(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized 30-return rolling volatility of aligned log returns."""
    return risk.rolling_volatility(log_returns(spark, folder))


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of aligned log returns in 55 bins per symbol."""
    return risk.return_histogram(log_returns_once(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of each symbol's aligned log returns."""
    return risk.approx_return_quantiles(log_returns(spark, folder))


def resample_daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC per symbol straight from the 30-minute files."""
    return resample.resample_daily_ohlc(candles_of(spark, folder))


def resample_candles_to_interval(
    spark: SparkSession, folder: str, source: str = "1s", target: str = "1m"
) -> DataFrame:
    """Fine candles rolled up to a coarser interval, e.g. 1-second to 1-minute bars."""
    return resample.resample_to_interval(candles_of(spark, folder, source), target)


def intraday_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday return and daily range of each resampled daily bar."""
    return risk.intraday_metrics(resample_daily_ohlc(spark, folder))


def intraday_metrics_once(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday metrics of checkpointed daily bars, for jobs that read them several times."""
    return risk.intraday_metrics(daily_bars_once(spark, folder))


def period_return(spark: SparkSession, folder: str) -> DataFrame:
    """Simple return of each daily close against the previous one (unaligned)."""
    return risk.period_return(daily_close(spark, folder))


def with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekday name and season of each daily bar."""
    return calendar.with_calendar(resample_daily_ohlc(spark, folder))


def seasonal_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Mean intraday return and daily range by symbol and season."""
    return calendar.seasonal_risk_return(intraday_metrics(spark, folder))


def weekday_return_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean intraday return by weekday (rows) and symbol (columns)."""
    return calendar.weekday_return_pivot(intraday_metrics_once(spark, folder))


def headline_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: growth, volatility, widest-range season, best weekday, summer return.

    One scan of the candles gives daily bars (checkpointed); the daily closes
    for the aligned risk and the complete bars for the calendar statistics
    both come from them.
    """
    bars = materialize(resample.daily_bars(candles_of(spark, folder)))
    closes = bars.filter(F.col("close").isNotNull()).select("symbol", "d", "close")
    metrics = risk.intraday_metrics(bars.dropna(subset=["open", "high", "low", "close"]))
    return calendar.headline_findings(
        risk.risk_summary(risk.align_closes(closes)), calendar.seasonal_risk_return(metrics), metrics
    )


def notebook_market_analysis(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole analysis job over the 30-minute candle files.

    Scans the candles once into daily bars (written, which also cuts the
    lineage), then derives the overview, quality report, aligned risk
    summary, rolling volatility, return histogram and calendar tables from
    them and writes each to a new folder for this run under ``target``
    (default: the shared checkpoint folder).  Returns one row per written
    table with its path and row count.
    """
    out = new_run_dir(spark, "analysis", target)
    raw30 = of_interval(raw_candles(spark, folder), "30m")
    candles = candles_of(spark, folder)
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
        return written[name]

    save("overview", quality.series_overview(candles))
    save("quality", quality.quality_report(normalize_candles(raw30)))
    bars = save("daily_bars", resample.daily_bars(candles))
    closes = bars.filter(F.col("close").isNotNull()).select("symbol", "d", "close")
    daily = bars.dropna(subset=["open", "high", "low", "close"])
    aligned = save("aligned_closes", risk.align_closes(closes))
    returns = save("log_returns", risk.log_returns(aligned))
    risk_table = save("risk_summary", risk.risk_summary(aligned))
    save("normalized_close", risk.normalized_close(aligned))
    save("rolling_volatility", risk.rolling_volatility(returns))
    save("return_histogram", risk.return_histogram(returns))
    metrics = save("intraday_metrics", risk.intraday_metrics(daily))
    seasonal = save("seasonal_risk_return", calendar.seasonal_risk_return(metrics))
    save("weekday_return_pivot", calendar.weekday_return_pivot(metrics))
    save("headline_findings", calendar.headline_findings(risk_table, seasonal, metrics))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(f"{out}/{name}").alias("path"), "rows"
        )
        for name, df in written.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
