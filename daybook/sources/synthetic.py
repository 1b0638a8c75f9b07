"""Synthetic tables built by Spark from a row range.

Every value is derived from the row id and a seed through a hash, not from
``rand``: a retried task regenerates exactly the rows it lost, and the tables
are the same on every run and cluster size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.dates import as_date, as_dates
from daybook.functions.expressions import hash_id, keyed_uniform

# Region weights of the generated daily call files, in percent.
CALL_REGION_WEIGHTS = {"MSK": 50, "SPB": 30, "KHB": 10, "POV": 4, "SIB": 3, "SOU": 3}


def _city(r: Column, hot_share: float, small_cities: int) -> Column:
    small = F.concat(
        F.lit("SMALL_CITY_"),
        F.round((r - F.lit(hot_share)) / F.lit(1.0 - hot_share) * small_cities).cast("int").cast("string"),
    )
    return F.when(r < hot_share, F.lit("BIG_CITY")).otherwise(small)


def generate_skewed_events(
    spark: SparkSession,
    start: dt.date | str,
    days: int,
    rows_per_day: int,
    hot_share: float = 0.9,
    seed: int = 0,
    small_cities: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """``date, event_id, city, skew_key`` rows: ``days`` dates of ``rows_per_day`` events each.

    A share ``hot_share`` of the rows is ``BIG_CITY`` (``skew_key`` =
    ``big_event``); the rest spread over ``SMALL_CITY_0`` ... ``SMALL_CITY_<n>``
    with ``skew_key`` equal to the id.  ``event_id`` is the SHA-256 of the row
    number.  Write it with ``partitionBy("date")``.
    """
    start = as_date(start)
    ids = spark.range(0, days * rows_per_day, numPartitions=partitions)
    r = keyed_uniform(F.col("id"), f"{seed}/city")
    return ids.select(
        F.date_add(F.lit(start), (F.col("id") / rows_per_day).cast("int")).cast("string").alias("date"),
        hash_id(F.col("id")).alias("event_id"),
        _city(r, hot_share, small_cities).alias("city"),
    ).withColumn(
        "skew_key", F.when(F.col("city") == "BIG_CITY", F.lit("big_event")).otherwise(F.col("event_id"))
    )


def _weighted_choice(r: Column, weights: Mapping[str, float]) -> Column:
    total = float(sum(weights.values()))
    expr = None
    upper = 0.0
    items = list(weights.items())
    for name, w in items[:-1]:
        upper += w / total
        expr = F.when(r < upper, F.lit(name)) if expr is None else expr.when(r < upper, F.lit(name))
    last = F.lit(items[-1][0])
    return last if expr is None else expr.otherwise(last)


def generate_calls(
    spark: SparkSession,
    dates: Sequence[dt.date | str],
    rows_per_day: int = 100_000,
    weights: Mapping[str, float] = CALL_REGION_WEIGHTS,
    seed: int = 0,
    users: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """``date, user_id, call_region, call_time`` rows: ``rows_per_day`` calls for each date.

    Users are 1..``users``, the region is drawn by ``weights`` and
    ``call_time`` is 0..999.  Write it per region and date with
    ``partitionBy("call_region", "date")`` to get one folder per daily file.
    """
    days = as_dates(dates)
    ids = spark.range(0, len(days) * rows_per_day, numPartitions=partitions)
    day_index = (F.col("id") / rows_per_day).cast("int")
    day = F.element_at(F.array(*[F.lit(d) for d in days]), day_index + 1)
    return ids.select(
        day.alias("date"),
        (F.floor(keyed_uniform(F.col("id"), f"{seed}/user") * users) + 1).cast("int").alias("user_id"),
        _weighted_choice(keyed_uniform(F.col("id"), f"{seed}/region"), weights).alias("call_region"),
        F.floor(keyed_uniform(F.col("id"), f"{seed}/time") * 1000).cast("int").alias("call_time"),
    )
