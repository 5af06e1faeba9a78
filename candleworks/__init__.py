"""Spark-native toolkit for market candle (OHLCV) time series.

The package ingests candles for any number of instruments, checks their
quality, maintains a star-schema warehouse through repeatable upserts, rolls
intraday bars up to days and computes returns, volatility, return
distributions and calendar patterns.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a large cluster.

Layout:

* :mod:`candleworks.functions` - column expressions (intervals, seasons, ids).
* :mod:`candleworks.sources` - candle files, raw API pages, warehouse loads.
* :mod:`candleworks.operators` - quality, resampling, risk, calendar and
  warehouse operators.
* :mod:`candleworks.plans` - whole jobs over a folder of tables.
* :mod:`candleworks.streaming` - incremental versions of the jobs.
"""

__version__ = "0.1.0"
