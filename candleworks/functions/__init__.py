"""Column expressions used throughout the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from candleworks.functions.calendar import (
    SEASON_NAMES,
    WEEKDAY_NAMES,
    date_id,
    datetime_id,
    season_id,
    season_name,
    weekday_name,
)
from candleworks.functions.columns import (
    clean_double,
    finite_or_null,
    is_missing,
    normalized_symbol,
    ratio,
    to_warehouse_decimal,
)
from candleworks.functions.intervals import (
    epoch_micros,
    file_interval,
    floor_to_step,
    from_epoch_micros,
    from_epoch_millis,
    interval_micros,
    step_micros,
)

__all__ = [
    "SEASON_NAMES",
    "WEEKDAY_NAMES",
    "clean_double",
    "date_id",
    "datetime_id",
    "epoch_micros",
    "file_interval",
    "finite_or_null",
    "floor_to_step",
    "from_epoch_micros",
    "from_epoch_millis",
    "interval_micros",
    "is_missing",
    "normalized_symbol",
    "ratio",
    "season_id",
    "season_name",
    "step_micros",
    "to_warehouse_decimal",
    "weekday_name",
]
