"""Candle intervals and zone-free epoch arithmetic on ``timestamp_ntz``.

All times are UTC wall-clock values without a zone.  The helpers convert
between ``timestamp_ntz`` and epoch units with ``timestamp_diff`` and
``timestamp_add`` so that results never depend on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one unit of an interval string such as "30m", in microseconds.
UNIT_MICROS = {
    "s": 1_000_000,
    "m": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
    "w": 604_800_000_000,
}

_INTERVAL = re.compile(r"^([0-9]+)([smhdw])$")



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def interval_micros(interval: str) -> int:
    """Length of an interval string ("1s", "30m", "4h", "1d", "1w") in microseconds."""
    match = _INTERVAL.match(interval.strip())
    if not match or int(match.group(1)) <= 0:
        raise ValueError(f"unsupported candle interval: {interval!r}")
    return int(match.group(1)) * UNIT_MICROS[match.group(2)]


def step_micros(interval_col) -> Column:
    """Interval length in microseconds for a column of interval strings.

    NULL for text that is not a positive number followed by s, m, h, d or w.
    """
    c = F.col(interval_col) if isinstance(interval_col, str) else interval_col
    number, unit = F.left(c, F.length(c) - 1), F.right(c, F.lit(1))
    unit_len = F.coalesce(
        *[F.when(unit == u, F.lit(us)) for u, us in UNIT_MICROS.items()]
    )
    only_digits = (number != "") & (F.translate(number, "0123456789", "") == "")
    value = F.when(only_digits, number.try_cast("long") * unit_len)
    return F.when(value > 0, value)


def file_interval(file_col="file_name") -> Column:
    """Interval part of a candle file name: the text after the last '_' without '.parquet'."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, r"_([^_/]*?)(\.parquet)?$", 1)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def from_epoch_micros(us) -> Column:
    """``timestamp_ntz`` for microseconds since 1970-01-01 00:00."""
    c = F.col(us) if isinstance(us, str) else us
    return F.timestamp_add("MICROSECOND", c, _epoch())


def from_epoch_millis(ms) -> Column:
    """``timestamp_ntz`` for epoch milliseconds."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", c, _epoch())


def floor_to_step(ts, step_us) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``step_us`` since the epoch."""
    step = F.lit(step_us) if isinstance(step_us, int) else step_us
    us = epoch_micros(ts)
    return from_epoch_micros(F.floor(us / step) * step)
