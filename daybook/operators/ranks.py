"""Exact order statistics of columns of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import cut_lineage


def values_at(df: DataFrame, column: str, places: Sequence[int]) -> list:
    """The values that stand at ``places`` (from 1) when the column is sorted, NULLs left out.

    Equal values are counted before they are sorted.  The sort is spread over range
    partitions; only the number of rows in each is summed in one task.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    ranges = cut_lineage(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    parts = ranges.groupBy("part").agg(F.sum("rows").alias("part_rows"), F.min("value").alias("start"))
    earlier = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("before"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    ranked = ranges.join(F.broadcast(parts), "part").select("value", "rows", upto.alias("upto"))
    wanted = F.explode(F.array(*[F.lit(place).cast("long") for place in places])).alias("place")
    held = ranked.select("value", "rows", "upto", wanted).where("place > upto - rows AND place <= upto")
    found = {row["place"]: row["value"] for row in held.collect()}
    return [found[place] for place in places]


def fifth_score(df: DataFrame, column: str, rows: int) -> Column:
    """Score from 1 to 5: ``1 + floor(5 b / rows)``, where ``b`` rows of ``df`` have a smaller value.

    At least ``p`` values are smaller than a value just when it exceeds the one
    at place ``p``, so four values of the sorted column decide all scores.
    """
    limits = values_at(df, column, [-(-rows * fifth // 5) for fifth in range(1, 5)]) if rows else []
    return sum((F.when(F.col(column) > F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(1)).cast("int")
