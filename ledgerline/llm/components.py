"""Connected components of links between ids, by contraction.

In each round every id joins the neighbour that has the most links (among equals, the one
with the smallest hash), unless it stands above all its neighbours itself.  Joined ids
become one, links inside them go, and the rest is contracted again.  A star takes one round
and a chain of n ids about log n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import fixed


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id of ``links`` (``a``, ``b``)."""
    edges = fixed(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), compact=True)
    joined = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("top", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = both.groupBy("a").count().select(F.col("a").alias("id"), F.struct(-F.col("count"), F.xxhash64("a"), F.col("a").alias("id")).alias("rank"))
        nearest = both.join(rank.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("rank").alias("nearest"))
        moves = fixed(nearest.join(rank, "id").select("id", F.least("nearest", "rank")["id"].alias("to")), compact=True)
        to = lambda column: moves.select(F.col("id").alias(column), F.col("to").alias(f"{column}_to"))
        edges = fixed(
            edges.join(to("a"), "a").join(to("b"), "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            compact=True,
        )
        joined = fixed(joined.join(to("top"), "top", "left").select("id", F.coalesce("top_to", "top").alias("top")), compact=True)
    smallest = joined.groupBy("top").agg(F.min("id").alias("component"))
    return joined.join(smallest, "top").select("id", "component")
