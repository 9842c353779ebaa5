"""Connected components of a large link table by repeated local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(src, dst)``.

    In each round every node joins whichever of itself and its neighbours has
    the smallest hash in that round, and the links are drawn anew between the
    chosen nodes. A constant share of the nodes vanishes in each round, also on
    long chains, so the number of rounds grows with the logarithm of the
    largest component. Every round is a written table, no group is gathered in
    one task, and ``component`` is some node of the component.
    """
    edges = written(links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    members = None
    turn = 0
    while members is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("to"))
        chosen = both.groupBy("src").agg(F.min(rank("dst")).alias("near")).select(F.col("src").alias("from"), F.least("near", rank("src"))["to"].alias("to"))
        chosen = written(chosen, "chosen")
        if members is None:
            members = chosen.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            moved = members.join(chosen, F.col("component") == F.col("from"), "left")
            members = written(moved.select("node", F.coalesce("to", "component").alias("component")), "members")
        ends = edges.join(chosen, F.col("src") == F.col("from")).select(F.col("to").alias("src"), "dst")
        ends = ends.join(chosen, F.col("dst") == F.col("from")).select("src", F.col("to").alias("dst")).where("src <> dst")
        edges = written(ends.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
        turn += 1
    return members
