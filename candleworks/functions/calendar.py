"""Calendar attributes: warehouse ids, seasons and weekday names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions.intervals import epoch_micros

# Meteorological seasons by season_id: 1 Winter (Dec-Feb), 2 Spring (Mar-May),
# 3 Summer (Jun-Aug), 4 Fall (Sep-Nov).
SEASON_NAMES = ["Winter", "Spring", "Summer", "Fall"]

# English weekday names, Monday first, matching weekday numbers 0 to 6.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_id(month) -> Column:
    """1 for December to February, 2 March-May, 3 June-August, 4 September-November."""
    return (F.floor((_col(month) % 12) / 3) + 1).cast("long")


def season_name(month) -> Column:
    """Season name of a month number."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASON_NAMES]), season_id(month).cast("int"))


def weekday_name(d) -> Column:
    """Full English weekday name of a date, Monday to Sunday."""
    return F.element_at(F.array(*[F.lit(s) for s in WEEKDAY_NAMES]), F.weekday(_col(d)) + 1)


def date_id(d) -> Column:
    """The digits yyyyMMdd of a date or timestamp as a number."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def datetime_id(ts) -> Column:
    """The digits yyyyMMddHHmmssSSS of a ``timestamp_ntz``; microseconds are cut off."""
    c = _col(ts)
    millis = F.pmod(epoch_micros(c), F.lit(1_000_000)) / 1000
    return (
        date_id(c) * 1_000_000_000
        + F.hour(c) * 10_000_000
        + F.minute(c) * 100_000
        + F.second(c) * 1_000
        + F.floor(millis)
    ).cast("long")
