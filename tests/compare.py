"""Comparison of a Spark result with the rows of reference SQL run in DuckDB."""

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "candles",
    "kline_pages",
    "dim_symbol",
    "dim_date",
    "dim_datetime",
    "dim_season",
    "fact_ohlcv",
    "fact_ohlcv_daily",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def reference_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    pdf = duckdb_rows(folder, sql)
    missing = [c for c in columns if c not in pdf.columns]
    if missing:
        raise AssertionError(f"reference lacks columns {missing}")
    pdf = pdf[columns]
    return [tuple(_norm(x) for x in row) for row in pdf.itertuples(index=False, name=None)]


def differences(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when they match)."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    out = []
    for a, b in zip(g, w):
        if not _close(a, b):
            out.append(f"got {a}\n want {b}")
            if len(out) >= limit:
                break
    return out
