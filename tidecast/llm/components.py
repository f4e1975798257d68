"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that is not its own root.

    ``links`` has long columns ``a`` and ``b``. Every turn re-hangs each node's neighbours on its
    smallest one, first the larger neighbours, then the smaller; the graph becomes a set of stars in
    about log(n) turns. Only links travel between tasks, never whole components.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.filter("root > node").join(nearest, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")))
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(nearest, "node").select(
            F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.filter("node <> root").distinct())
