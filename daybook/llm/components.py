"""Connected components of a link table, by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (a, b: long, either order).

    Result: ``node, root``, for linked nodes other than the roots themselves.
    Each pass points every node at its smallest neighbour, points the others
    there too, and then follows one pointer further, until every node points
    at one root.  Links are never collected.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while not _settled(edges):
        smallest = F.min("root").over(Window.partitionBy("node"))
        hooked = (
            edges.withColumn("_least", smallest)
            .select(F.explode(F.array(F.struct("node", F.col("_least").alias("root")), F.struct(F.col("root").alias("node"), F.col("_least").alias("root")))).alias("_edge"))
            .select("_edge.*").filter("node != root").distinct()
        )
        further = hooked.groupBy(F.col("node").alias("_via")).agg(F.min("root").alias("_next"))
        jumped = hooked.join(further, F.col("root") == F.col("_via"), "left").select("node", F.coalesce("_next", "root").alias("root"))
        edges = stored(jumped.distinct(), "links")
    return edges


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root is itself a node."""
    # a row for each node and root, with how often it points at something
    uses = edges.select(F.col("node").alias("id"), F.lit(1).alias("points"), F.lit(0).alias("is_root"))
    uses = uses.unionAll(edges.select("root", F.lit(0), F.lit(1)))
    counts = uses.groupBy("id").agg(F.sum("points").alias("points"), F.max("is_root").alias("is_root"))
    return counts.filter("points > 1 or points = 1 and is_root = 1").isEmpty()
