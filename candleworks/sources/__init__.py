"""Sources and sinks: candle files, raw API pages and warehouse loads."""
