"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.scratch import stored


def _is_flat(stars: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    twice = stars.groupBy("child").count().where("count > 1")
    nested = stars.select(F.col("parent").alias("child")).join(stars.select("child"), "child", "left_semi")
    return twice.isEmpty() and nested.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (child, parent), without the smallest ids themselves.

    ``links`` has two id columns, ``a`` and ``b``, in any order.  Alternating
    large-star and small-star steps pull every id towards the smallest one it
    can reach, in a number of steps that grows with the logarithm of the
    longest chain.  Each step combines minima before the shuffle, so a hub
    with very many links does not end in one task.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .where("child <> parent")
        .distinct(),
        "links",
    )
    while not _is_flat(edges):
        both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
            edges.select(F.col("parent").alias("u"), F.col("child").alias("v"))
        )
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("child"), F.col("m").alias("parent"))
        large = stored(large.distinct(), "large-star")
        least = stored(large.groupBy("child").agg(F.min("parent").alias("m")), "least")
        small = large.join(least, "child").where("parent <> m").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "parent")).distinct(), "small-star")
    return edges
