"""Connected components of a table of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.runtime import reliable_checkpoint


def _total(edges: DataFrame) -> tuple:
    """A count and sum that differ when the edges do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has ``a`` and ``b``.  Every round joins each node's neighbours to the smallest of them, first
    those larger than the node and then the others, until nothing changes.  The links always form the
    same components and become stars, so the number of rounds grows with the logarithm of the longest path.
    No node's neighbours are gathered in one place.
    """
    edges = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    total = _total(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = reliable_checkpoint(small.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges, last, total = new, total, _total(new)
        if last == total:
            break
    return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.col("b").alias("component"))
