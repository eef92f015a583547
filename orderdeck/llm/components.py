"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.common import keep


def _hang(edges: DataFrame, *, small: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger ones (large star) or the others (small star).

    Minima are summed up before the shuffle, and the join back may be split,
    so one node may have any number of neighbours.
    """
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.join(lowest, "a")
    out = near.filter("b <> low" if small else "b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node that is not a root itself.

    ``edges`` has two long columns ``a`` and ``b``.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    now = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "components")
    mark = None
    while True:
        # a star forest has one edge for each node, and no root that hangs on another node
        row = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if tuple(row) == mark or not row["n"]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(row)
        now = keep(_hang(_hang(now, small=False), small=True), "components")
