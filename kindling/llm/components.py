"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, from edges ``(a, b)``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links itself and its smaller
    neighbours to the smallest.  Edges turn into one star per component; there
    are never more of them than at the start, and each round ends in a written
    table.  Returns ``node`` and ``component`` for the nodes of edges between
    different nodes; edges with a null end are ignored.
    """
    stars = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("a is not null and b is not null and a != b").distinct(), "stars")
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("root", "node"))
        # Written first: a join on fresh partitions lets Spark split those of nodes with very many neighbours.
        lowest = saved(both.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
        stars = saved(small.union(lowest).distinct(), "stars")
        last, state = state, _state(stars)
        if state == last:
            break
    return stars.withColumnRenamed("root", "component")


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
