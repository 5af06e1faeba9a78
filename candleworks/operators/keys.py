"""Surrogate keys: integer ids for new natural keys, existing ids kept.

Ids are dense and deterministic: new keys are numbered in key order after
the largest existing id, so a rerun over the same input gives the same ids.
Large inputs are numbered in two levels - row numbers inside small groups
plus cumulative group offsets - so no task ever sorts the whole input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_id(existing: DataFrame, id_col: str) -> Column:
    """Scalar subquery: one above the largest existing id (1 for an empty table)."""
    return existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long") + 1).scalar()


def number_rows(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    start: Column,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in the order of ``order_cols``.

    ``order_cols`` must be unique.  With ``group_cols`` (a coarse prefix of
    the order, such as symbol and day) rows are numbered inside each group
    and shifted by the number of rows in all earlier groups, computed from
    the small table of group counts.  Without it the rows are
    numbered by one global window, which suits small inputs such as new
    dimension members.
    """
    if not group_cols:
        w = Window.orderBy(*order_cols)
        return df.withColumn(id_col, start + F.row_number().over(w) - 1)
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _group_offsets(counts, group_cols)
    inside = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    numbered = df.withColumn("_rn", inside).join(offsets, group_cols)
    return numbered.withColumn(id_col, start + F.col("_offset") + F.col("_rn") - 1).drop("_rn", "_offset")


def _group_offsets(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows in all earlier groups, for each group of ``counts`` (columns group_cols, _n).

    With two or more grouping columns the offsets are built in two levels:
    a running sum inside each value of the first column (a window partitioned
    by it) plus the running sum of the first column's totals, so the only
    unpartitioned window spans one row per first-column value (a symbol),
    not one per group.
    """
    upto = Window.unboundedPreceding
    if len(group_cols) == 1:
        before = Window.orderBy(*group_cols).rowsBetween(upto, -1)
        return counts.select(*group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    outer, inner = group_cols[0], group_cols[1:]
    within = Window.partitionBy(outer).orderBy(*inner).rowsBetween(upto, -1)
    local = counts.select(*group_cols, "_n", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_local"))
    totals = counts.groupBy(outer).agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy(outer).rowsBetween(upto, -1)
    starts = totals.select(outer, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return local.join(starts, outer).select(*group_cols, (F.col("_start") + F.col("_local")).alias("_offset"))


def assign_surrogate_keys(existing: DataFrame, natural: DataFrame, key: str, id_col: str) -> DataFrame:
    """One row per key in ``existing`` or ``natural``: ``key``, ``id_col``, ``is_new``.

    Existing keys keep their ids; new keys get max + 1 to max + count, in key
    order.  Running it on its own output adds nothing.
    """
    old = existing.select(key, F.col(id_col).cast("long").alias(id_col))
    new_keys = natural.select(key).distinct().join(old, key, "left_anti")
    fresh = number_rows(new_keys, id_col, [key], next_id(existing, id_col))
    return old.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
