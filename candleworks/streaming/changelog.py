"""Append-only change logs written by streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.sources.loads import read_if_exists

EPOCH = "_batch"


class ChangeLog:
    """Latest value per key over rows appended batch by batch."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's rows tagged with its id (a replay appends identical rows)."""
        batch.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(self.root)

    def current(self, schema: str) -> DataFrame | None:
        """One row per key: the values of its latest batch; None before the first batch.

        ``schema`` is the DDL of the appended rows including the batch column.
        """
        log = read_if_exists(self.spark, self.root, schema)
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != EPOCH]
        latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
