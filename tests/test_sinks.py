"""Writers: reruns change nothing, other partitions and slices survive, failures leave targets alone."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions import exact_sum
from daybook.plans import marketplace
from daybook.session import table_path
from daybook.sources import jdbc, tables
from tests.conftest import tables_dir


def test_ingest_replaces_only_present_dates(spark, scratch):
    raw = marketplace.read_shop_events(spark, tables_dir("sf0.001"))
    target = str(scratch / "ingest-market")
    marketplace.ingest_market_events(raw.repartition(16), target)
    before = marketplace.read_market_events(spark, target).count()
    files = glob.glob(f"{target}/event_date=*/*.parquet")
    assert len(files) == len(set(map(os.path.dirname, files)))  # one a date, however scattered the rows were
    assert before == raw.count()
    # Rerun, then reload a single day with one row: only that day changes.
    marketplace.ingest_market_events(raw, target)
    assert marketplace.read_market_events(spark, target).count() == before
    one_day = raw.where(F.col("event_time").startswith("2019-10-05")).limit(1)
    marketplace.ingest_market_events(one_day, target)
    after = marketplace.read_market_events(spark, target)
    day = dt.date(2019, 10, 5)
    old_day = raw.where(F.col("event_time").startswith("2019-10-05")).count()
    assert after.where(F.col("event_date") == day).count() == 1
    assert after.count() == before - old_day + 1
    assert after.where(F.col("event_date").isNull()).count() > 0


def test_refresh_leaves_other_dates_untouched(spark, scratch):
    raw = marketplace.read_shop_events(spark, tables_dir("sf0.001"))
    events_target, daily_target = str(scratch / "refresh-events"), str(scratch / "refresh-daily")
    full = marketplace.daily_marketplace_refresh(spark, raw, events_target, daily_target)
    full_rows = sorted(map(repr, full.collect()))
    changed = raw.where(~F.col("event_time").startswith("2019-10-02") | F.col("event_time").isNull())
    part = marketplace.daily_marketplace_refresh(spark, changed, events_target, daily_target, ["2019-10-02"])
    assert part.count() == 0
    daily = marketplace.read_event_types_daily(spark, daily_target)
    assert daily.where(F.col("event_date") == dt.date(2019, 10, 2)).count() == 0
    others = daily.where(F.col("event_date") != dt.date(2019, 10, 2))
    assert others.count() == full.where(F.col("event_date") != dt.date(2019, 10, 2)).count()
    again = marketplace.daily_marketplace_refresh(spark, raw, events_target, daily_target, ["2019-10-02"])
    assert again.count() > 0
    assert sorted(map(repr, marketplace.read_event_types_daily(spark, daily_target).collect())) == full_rows


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.CALL_FILES)


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.CALL_ROWS)


def test_ingest_spread_over_files_keeps_rows(spark, scratch):
    import glob

    raw = marketplace.read_shop_events(spark, tables_dir("sf0.001"))
    target = str(scratch / "ingest-spread")
    marketplace.ingest_market_events(raw, target, files_per_date=2)
    back = marketplace.read_market_events(spark, target)
    want = marketplace.to_market_events(raw)
    assert sorted(repr(tuple(r)) for r in back.collect()) == sorted(repr(tuple(r)) for r in want.collect())
    for folder in glob.glob(f"{target}/event_date=*"):
        assert 1 <= len(glob.glob(f"{folder}/*.parquet")) <= 2


def test_catalog_partition_overwrite_keeps_other_partitions(spark):
    from daybook.sources.tables import overwrite_table_partitions, write_table

    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    first = spark.createDataFrame([(1, 5, d1), (2, 6, d1), (3, 7, d2)], "user_id int, count int, date date")
    write_table(first, "sink_check.counts", partition_by=["date"])
    mode_before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    replacement = spark.createDataFrame([(9, 9, d1)], "user_id int, count int, date date")
    overwrite_table_partitions(replacement, "sink_check.counts")
    got = sorted(tuple(r) for r in spark.table("sink_check.counts").collect())
    assert got == [(3, 7, d2), (9, 9, d1)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode_before


def test_failed_ingest_leaves_the_table_and_a_rerun_completes(spark, scratch):
    raw = marketplace.read_shop_events(spark, tables_dir("sf0.001"))
    target = str(scratch / "ingest-restart")
    marketplace.ingest_market_events(raw, target)
    before = sorted(repr(tuple(r)) for r in marketplace.read_market_events(spark, target).collect())
    # A made-up failure part-way through the write: one row raises.
    stop = F.when(F.col("event_time").startswith("2019-10-15"), F.raise_error(F.lit("stop")))
    failing = raw.withColumn("price", stop.otherwise(F.col("price")))
    with pytest.raises(Exception):
        marketplace.ingest_market_events(failing, target)
    assert sorted(repr(tuple(r)) for r in marketplace.read_market_events(spark, target).collect()) == before
    marketplace.ingest_market_events(raw, target)
    assert sorted(repr(tuple(r)) for r in marketplace.read_market_events(spark, target).collect()) == before


def test_files_per_folder_and_their_size(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "cast(id % 2 as string) as day")
    for files, limit, expected in ((4, 1 << 30, 4), (1, 20_000, 11)):
        target = str(scratch / f"spread-{files}")
        tables.spread_partitions(rows, ["day"], files, limit, row_bytes=88).write.partitionBy("day").parquet(target)
        counts = spark.read.parquet(target).groupBy("day", F.input_file_name()).count().collect()
        assert len(counts) == 2 * expected
        assert max(r["count"] for r in counts) * 88 <= max(limit, 20_000)


def test_exact_sum_keeps_large_values(spark):
    total = spark.createDataFrame([(1e29,), (1.0,), (None,)], "v double").select(exact_sum("v")).first()[0]
    assert total == 1e29 + 1.0


def test_only_listed_slices_are_loaded(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "region string, n int")
    slices = spark.createDataFrame([("a",)], "region string")
    assert [r.n for r in jdbc.rows_of_slices(rows, slices, ["region"]).collect()] == [1]


def test_new_contents_of_a_folder_get_new_tables(spark, scratch):
    folder = str(scratch / "reused")
    spark.range(3).write.parquet(f"{folder}/t.parquet")
    first = table_path(spark, folder, "out")
    assert table_path(spark, folder, "out") == first
    spark.range(5).write.mode("overwrite").parquet(f"{folder}/t.parquet")
    assert table_path(spark, folder, "out") != first
    assert table_path(spark, folder, "out", follows_arrivals=True) == table_path(spark, folder, "out", follows_arrivals=True)
