"""Command line: run one job over a folder of tables.

    python -m candleworks <job> <folder> [--target PATH] [--show N]

Jobs that write use ``--target`` (default: a new folder under
``spark.checkpoint.dir``).  ``audit_candle_files`` fails the run (exit code 1)
when any file has a critical defect.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from candleworks.plans import acquisition, analysis, dashboard, quality, warehouse
from candleworks.streaming import jobs as streaming

MODULES = [analysis, quality, warehouse, dashboard, acquisition, streaming]
WRITERS = {
    "audit_candle_files",
    "notebook_market_analysis",
    "load_warehouse",
    "refresh_daily_fact",
    "incremental_warehouse_load",
    "write_warehouse",
    "write_candle_files",
    "fetch_candles",
    "fetch_candles_report",
    "update_candle_files",
    "insert_missing_datetimes",
    "load_gate_report",
    "load_change_summary",
    "refresh_warehouse_from_pages",
    "stream_fact_upsert_final",
    "stream_daily_bars",
    "stream_quality_counters",
    "stream_fact_upsert",
}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m candleworks")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--target")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"candleworks-{args.job}").getOrCreate()
    fn = find_job(args.job)
    kwargs = {}
    if args.job in WRITERS and args.target:
        kwargs["target"] = args.target
    if args.job == "audit_candle_files":
        kwargs["enforce"] = True
    try:
        result = fn(spark, args.folder, **kwargs)
    except quality.AuditFailed as err:
        print(err, file=sys.stderr)
        return 1
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
