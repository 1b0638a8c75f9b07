"""Groups of names that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest name reachable from each linked name: ``name, smallest``.

    ``links`` holds two columns of names in any order; a name that is the smallest of
    its group has no row.  Every pass turns links towards smaller
    names: all neighbours of a name, then all names that it points at, are linked to
    the smallest of them.  The number of passes grows with the logarithm of
    the longest chain.  No task holds the neighbours of a name that many
    others are linked to: only their smallest is gathered, then joined back.
    """
    first, second = links.columns
    ends = links.select(F.greatest(first, second).alias("name"), F.least(first, second).alias("smallest"))
    edges = cut_lineage(ends.where("name != smallest").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionAll(edges.select("smallest", "name")).toDF("name", "other")
        least = both.groupBy("name").agg(F.min("other").alias("least"))
        # larger neighbours move to the smallest one, or to the name itself
        outward = both.join(least, "name").where("other > name")
        outward = outward.select(F.col("other").alias("name"), F.least("name", "least").alias("smallest")).distinct()
        least = outward.groupBy("name").agg(F.min("smallest").alias("least"))
        inward = outward.join(least, "name").select(F.col("smallest").alias("name"), F.col("least").alias("smallest"))
        edges = cut_lineage(inward.where("name != smallest").unionAll(least).distinct())
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and combined hash of the links, which stay the same once every name points at its smallest."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("name", "smallest")), F.bit_xor(F.xxhash64("smallest", "name"))).first())
