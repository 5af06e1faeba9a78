"""Whole jobs: repeatable loads, corrections, publishing, candle stores and streams."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candleworks.operators import warehouse
from candleworks.plans import acquisition, quality
from candleworks.plans import warehouse as jobs
from candleworks.schemas import CANDLE_SCHEMA, WAREHOUSE_TABLES
from candleworks.session import new_run_dir
from candleworks.sources.candle_files import read_candle_datasets, write_candle_datasets
from candleworks.sources.loads import published_folders, read_published
from candleworks.sources.tables import read_table
from candleworks.streaming import jobs as streaming
from fixtures import candle_row, clean_candles


def empty_warehouse(spark):
    tables = {
        "dim_symbol": "symbol_id long, symbol string, base_asset string, quote_asset string, exchange string, launch_date date",
        "dim_date": "date_id long, d date, year int, month int, day int, weekday int, week_of_year int",
        "dim_datetime": "datetime_id long, dt timestamp_ntz, date_id long, hour int, minute int, second int",
        "fact_ohlcv": "ohlcv_id long, symbol_id long, datetime_id long, interval string, open decimal(18,6), "
        "high decimal(18,6), low decimal(18,6), close decimal(18,6), volume decimal(24,8), quote_asset_volume decimal(24,8), "
        "num_trades int, taker_buy_base decimal(24,8), taker_buy_quote decimal(24,8)",
        "fact_ohlcv_daily": "daily_id long, symbol_id long, date_id long, open decimal(18,6), high decimal(18,6), "
        "low decimal(18,6), close decimal(18,6), volume decimal(24,8), quote_asset_volume decimal(24,8), season_id long",
    }
    out = {name: spark.createDataFrame([], schema) for name, schema in tables.items()}
    out["dim_season"] = warehouse.season_rows(spark)
    return out


def load_once(spark, raw, current, root):
    load = new_run_dir(spark, "load", root)
    jobs.publish_with_daily(spark, load, jobs.load_candle_files(raw, current, load), current)
    return {**current, **{name: read_published(spark, root, name) for name in published_folders(spark, root)}}


def counts(tables):
    return {name: tables[name].count() for name in WAREHOUSE_TABLES}


def test_loading_twice_changes_nothing(spark, scratch):
    raw = clean_candles(spark)
    first = load_once(spark, raw, empty_warehouse(spark), f"{scratch}/w")
    assert counts(first) == {
        "dim_symbol": 2,
        "dim_date": 4,
        "dim_datetime": 7,
        "dim_season": 4,
        "fact_ohlcv": 9,
        "fact_ohlcv_daily": 7,
    }
    second = load_once(spark, raw, first, f"{scratch}/w")
    for name in WAREHOUSE_TABLES:
        assert sorted(first[name].collect()) == sorted(second[name].collect()), name


def test_rollup_of_the_warehouse_equals_bars_from_files(spark, scratch):
    from candleworks.operators import resample
    from candleworks.sources.candle_files import read_candle_files

    tables = load_once(spark, clean_candles(spark), empty_warehouse(spark), f"{scratch}/w")
    rolled = resample.rollup_daily(tables["fact_ohlcv"], tables["dim_datetime"], tables["dim_date"])
    named = jobs.named_daily_bars(rolled, tables["dim_symbol"], tables["dim_date"])
    files = resample.resample_daily_ohlc(read_candle_files(clean_candles(spark)))
    assert warehouse.compare_daily_bars(named, files).filter(~F.col("matches")).count() == 0
    assert named.count() == files.count() == 7


def test_a_correction_changes_one_daily_row(spark, scratch):
    first = load_once(spark, clean_candles(spark), empty_warehouse(spark), f"{scratch}/w")
    fixed = spark.createDataFrame(
        [candle_row("aaausdt", dt.datetime(2023, 3, 3), 99, 121, 99, 120, 2, 220)], CANDLE_SCHEMA
    )
    second = load_once(spark, fixed, first, f"{scratch}/w")
    before = {(r.symbol_id, r.date_id): r for r in first["fact_ohlcv_daily"].collect()}
    after = {(r.symbol_id, r.date_id): r for r in second["fact_ohlcv_daily"].collect()}
    changed = [k for k in before if before[k] != after[k]]
    assert len(changed) == 1 and after[changed[0]].close == Decimal("120.000000")
    assert before[changed[0]].daily_id == after[changed[0]].daily_id
    assert second["fact_ohlcv"].count() == 9


def test_loading_unchanged_files_again_changes_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    first = jobs.load_warehouse(spark, folder, f"{scratch}/wh").orderBy("ohlcv_id").collect()
    assert first == jobs.load_warehouse(spark, folder, f"{scratch}/wh").orderBy("ohlcv_id").collect()


def test_the_last_of_two_files_wins(spark, scratch):
    time = dt.datetime(2023, 3, 3)
    rows = [
        candle_row("aaausdt", time, 99, 200, 99, 150, 9, 900, file_name="a_30m.parquet"),
        candle_row("AAAUSDT", time, 99, 121, 99, 121, 2, 220, file_name="b_30m.parquet"),
    ]
    loaded = load_once(spark, spark.createDataFrame(rows, CANDLE_SCHEMA), empty_warehouse(spark), f"{scratch}/w")
    assert [r.close for r in loaded["fact_ohlcv"].collect()] == [Decimal("121.000000")]


def test_rejected_files_are_not_loaded(spark, scratch):
    bad = spark.createDataFrame(
        [candle_row("dddusdt", dt.datetime(2023, 3, 3), 10, 9, 8, 10, 1, 1)], CANDLE_SCHEMA
    )
    loaded = load_once(spark, clean_candles(spark).unionByName(bad), empty_warehouse(spark), f"{scratch}/w")
    assert {r.symbol for r in loaded["dim_symbol"].collect()} == {"AAAUSDT", "BBBUSDT"}


def test_a_broken_load_is_never_published(spark, scratch):
    root = f"{scratch}/w"
    tables = empty_warehouse(spark)
    first = jobs.write_warehouse_tables(spark, tables, root)
    orphan = spark.createDataFrame(
        [(1, 99, 20230101, Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1)],
        tables["fact_ohlcv_daily"].schema,
    )
    with pytest.raises(jobs.ConstraintViolation):
        jobs.write_warehouse_tables(spark, {**tables, "fact_ohlcv_daily": orphan}, root)
    assert set(published_folders(spark, root).values()) == {first}


def test_candle_datasets_replace_only_written_groups(spark, scratch):
    cols = ["interval", "symbol", "open_time", "close"]
    first = [("30m", "aaa", dt.datetime(2023, 1, 1), 1.0), ("30m", "bbb", dt.datetime(2023, 1, 1), 2.0)]
    for rows in (first, [("30m", "aaa", dt.datetime(2023, 1, 2), 3.0)]):
        write_candle_datasets(spark.createDataFrame(rows, cols).withColumn("open_time", F.col("open_time").cast("timestamp_ntz")), scratch)
    got = sorted((r.symbol, r.close) for r in read_candle_datasets(spark, scratch, ["open_time", "close"]).collect())
    assert got == [("aaa", 3.0), ("bbb", 2.0)]


def test_write_candle_files_is_repeatable(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    once = acquisition.write_candle_files(spark, folder, f"{scratch}/c")
    twice = acquisition.write_candle_files(spark, folder, f"{scratch}/c")
    assert once.count() == twice.count() == read_table(spark, folder, "candles").count()


def test_audit_fails_only_when_enforced(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    report = quality.audit_candle_files(spark, folder, target=f"{scratch}/audits")
    assert report.filter(~F.col("passed")).count() >= 1
    with pytest.raises(quality.AuditFailed):
        quality.audit_candle_files(spark, folder, enforce=True, target=f"{scratch}/audits")


def test_stream_daily_bars_survive_a_restart(spark, data_root, scratch):
    """Rows arrive as several files in shuffled order; the stream stops and restarts halfway."""
    folder = os.path.join(data_root, "sf0.01")
    source = f"{scratch}/source"
    candles = read_table(spark, folder, "candles").withColumn("_part", F.abs(F.xxhash64("open_time", "close")) % 6)
    for part in [3, 0, 5]:
        candles.filter(F.col("_part") == part).drop("_part").write.parquet(f"{source}/candles.parquet/p{part}")
    schema = candles.drop("_part").schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{source}/candles.parquet")
    root, ckpt = f"{scratch}/bars", f"{scratch}/ckpt"
    streaming.start_daily_bars(stream, root, ckpt).awaitTermination()
    for part in [1, 4, 2]:
        candles.filter(F.col("_part") == part).drop("_part").write.parquet(f"{source}/candles.parquet/p{part}")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{source}/candles.parquet")
    streaming.start_daily_bars(stream, root, ckpt).awaitTermination()
    bars = streaming.ChangeLog(spark, root, ["symbol", "d"]).current(streaming.DAILY_BAR_LOG)
    batch = streaming.daily_bar_updates(read_table(spark, folder, "candles"))
    cols = ["symbol", "d", "open", "high", "low", "close", "candles"]
    assert sorted(bars.select(cols).collect()) == sorted(batch.select(cols).collect())


def test_incremental_loads_keep_the_daily_fact_in_step_with_the_intraday_fact(spark, data_root, scratch):
    from candleworks.operators import resample

    folder = os.path.join(data_root, "sf0.01")
    target = f"{scratch}/inc"
    first = sorted(jobs.incremental_warehouse_load(spark, folder, target).collect())
    second = sorted(jobs.incremental_warehouse_load(spark, folder, target).collect())
    assert first == second
    fact, times, dates, daily = (
        read_published(spark, target, name) for name in ("fact_ohlcv", "dim_datetime", "dim_date", "fact_ohlcv_daily")
    )
    rolled = resample.rollup_daily(fact, times, dates)
    assert rolled.exceptAll(daily.select(*rolled.columns)).count() == 0
