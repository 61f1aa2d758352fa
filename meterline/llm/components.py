"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import shared_dir


def fingerprint_of(links: DataFrame) -> tuple:
    """Row count and hash sum of links, to see whether a pass changed them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every linked node.

    ``links`` has the columns ``a`` and ``b``.  Alternates large-star and
    small-star passes, which hang every node below smaller and smaller
    neighbours, until nothing changes: a number of passes that grows with the
    logarithm of the number of nodes.  Each pass is checkpointed to the shared
    folder.  Links with a null and links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    stars = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before, now = None, fingerprint_of(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        large = (
            both.join(lowest, F.col("a") == F.col("of"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        small = large.join(lowest, F.col("a") == F.col("of")).where("b != low").select(F.col("b").alias("a"), "low")
        stars = small.union(lowest).toDF("a", "b").distinct().checkpoint()
        before, now = now, fingerprint_of(stars)
    roots = stars.select("b", "b").distinct()
    return stars.union(roots).toDF("node", "component")
