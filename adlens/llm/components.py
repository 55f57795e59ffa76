"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, stored so that joins with it can split a node that has very many."""
    return stored(edges.groupBy("a").agg(F.min("b").alias("least")), "component-labels")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node that they are connected to.

    Takes edges ``a``, ``b`` between comparable, non-null values. Returns ``node``
    and ``root`` for every node but the roots. It alternates two steps until
    nothing changes: a node hands its larger neighbours to its smallest one, and
    then its smaller neighbours too. The number of rounds grows with the logarithm
    of the longest path. Each round is stored, and no node's neighbours are gathered.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = edges.union(edges.select("b", "a"))
        large = stored(
            both.join(_nearest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(),
            "links",
        )
        least = _nearest(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "links")
