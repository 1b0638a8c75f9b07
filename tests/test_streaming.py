"""Streaming jobs over files that arrive in several batches, with a restart in between."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate arrivals (one file each) under ``folder``."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival={i}")


def shop_rows(spark, users, time="2019-10-05 10:00:00 UTC"):
    return spark.createDataFrame(
        [(time, "view", 1, 7, None, None, 1.0, user, None) for user in users], schemas.SHOP_EVENTS
    ).coalesce(1)


def test_checkpoint_follows_its_table(spark, scratch):
    from daybook.session import stream_checkpoint

    first = stream_checkpoint(spark, str(scratch / "table-a"))
    assert stream_checkpoint(spark, str(scratch / "table-a")) == first
    assert stream_checkpoint(spark, str(scratch / "table-b")) != first
