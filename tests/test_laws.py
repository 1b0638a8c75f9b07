"""Properties of jobs whose exact rows are open: samples, salts, estimates, compaction."""

from __future__ import annotations

import glob
import math

from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans import marketplace, skew
from daybook.sources.synthetic import CALL_REGION_WEIGHTS, generate_calls, generate_skewed_events
from tests.conftest import tables_dir


def within_bounds(count: int, p: float, n: int) -> bool:
    return abs(count - p * n) <= 5 * math.sqrt(p * n) + 1


def test_samples_sizes_membership_and_superset(spark):
    events = skew.read_city_events(spark, tables_dir("sf0.1"))
    n = events.count()
    ids = events.select("event_id")
    samples = skew.id_samples(events)
    for name, p in skew.SAMPLE_FRACTIONS.items():
        part = samples.where(F.col("sample") == name)
        size = part.count()
        assert within_bounds(size, p, n), (name, size)
        assert part.join(ids, "event_id", "left_anti").count() == 0
        assert part.select("event_id").distinct().count() == size
    small = samples.where(F.col("sample") == "sample_small")
    assert small.count() == min(100, samples.where(F.col("sample") == "sample").count())
    assert small.join(samples.where(F.col("sample") == "sample"), "event_id", "left_anti").count() == 0
    a = skew.sample_events_by_key(events, 0.01, seed=3)
    b = skew.sample_events_by_key(events.repartition(7), 0.02, seed=3)
    assert a.join(b, "event_id", "left_anti").count() == 0
    assert within_bounds(a.count(), 0.01, n)


def test_join_strategies_return_equal_rows(spark):
    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    rows = None
    for strategy in skew.STRATEGIES:
        got = sorted(map(tuple, skew.join_events_sample(events, strategy, hot_keys=None).collect()))
        rows = got if rows is None else rows
        assert got == rows
    hot = sorted(map(tuple, skew.join_events_sample(events, "salted", hot_keys=["x"], buckets=4).collect()))
    assert hot == rows
    counts = {s: sorted(map(tuple, skew.sample_join_counts(events, skew.id_samples(events), s).collect()))
              for s in ("auto", "broadcast", "sort_merge")}
    assert counts["auto"] == counts["broadcast"] == counts["sort_merge"]


def test_salted_counts_match_plain_counts(spark):
    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    plain = {r[0]: r[1] for r in events.groupBy("city").count().collect()}
    for buckets in (1, 7, 23):
        assert {r[0]: r[1] for r in skew.city_counts_salted(events, buckets).collect()} == plain
        assert {r[0]: r[1] for r in skew.city_counts_salted(events, buckets, ["BIG_CITY"]).collect()} == plain


def test_salted_buckets_spread_the_hot_city(spark):
    events = skew.read_city_events(spark, tables_dir("sf0.1"))
    buckets = 23
    rows = skew.salted_bucket_counts(events, buckets).collect()
    assert all(0 <= r.salt < buckets for r in rows)
    big = [r["count"] for r in rows if r.city == "BIG_CITY"]
    total = sum(big)
    assert len(big) == buckets and max(big) <= 2 * total / buckets
    per_city = {}
    for r in rows:
        per_city[r.city] = per_city.get(r.city, 0) + r["count"]
    assert per_city == {r[0]: r[1] for r in events.groupBy("city").count().collect()}


def test_approx_distinct_within_tolerance(spark):
    events = skew.read_city_events(spark, tables_dir("sf0.1"))
    approx = skew.approx_city_distinct_events(events)
    exact = events.groupBy("date", "city").agg(F.count_distinct("event_id").alias("exact"))
    joined = approx.join(exact, ["date", "city"]).collect()
    assert all(abs(r.distinct_events - r.exact) <= max(2, 0.05 * r.exact) for r in joined)
    raw = marketplace.read_shop_events(spark, tables_dir("sf0.1"))
    est = marketplace.approx_event_types_daily(marketplace.to_market_events(raw))
    ex = marketplace.event_types_daily(marketplace.to_market_events(raw))
    keys = ["event_date", "category_id", "event_type"]
    pairs = est.join(ex.withColumnRenamed("distinct_customer_count", "exact"), keys, "full").collect()
    assert all(r.event_count is not None for r in pairs)
    off = [r for r in pairs if abs(r.distinct_customer_count - r.exact) > max(2, 0.05 * r.exact)]
    assert len(off) <= 0.01 * len(pairs)
    assert all(abs(r.distinct_customer_count - r.exact) <= max(2, 0.15 * r.exact) for r in pairs)


def test_compaction_keeps_rows_and_limits_files(spark, scratch):
    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    target = str(scratch / "compacted")
    skew.compact_city_events(events, target, files_per_date=2)
    back = spark.read.schema(schemas.CITY_EVENTS).parquet(target).select(*skew.EVENT_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))
    for folder in glob.glob(f"{target}/date=*"):
        assert 1 <= len(glob.glob(f"{folder}/*.parquet")) <= 2


def test_synthetic_events_follow_the_shares(spark):
    df = generate_skewed_events(spark, "2020-11-01", days=3, rows_per_day=2000, seed=1)
    assert df.count() == 6000
    assert df.select("event_id").distinct().count() == 6000
    by_date = {r[0]: r[1] for r in df.groupBy("date").count().collect()}
    assert by_date == {"2020-11-01": 2000, "2020-11-02": 2000, "2020-11-03": 2000}
    big = df.where("city = 'BIG_CITY'")
    assert 0.87 < big.count() / 6000 < 0.93
    assert big.where("skew_key <> 'big_event'").count() == 0
    small = df.where("city <> 'BIG_CITY'")
    assert small.where("skew_key <> event_id").count() == 0
    assert small.select("city").distinct().count() <= 101


def test_synthetic_calls_follow_the_weights(spark):
    df = generate_calls(spark, ["2023-03-01", "2023-03-02"], rows_per_day=5000, seed=2)
    assert df.count() == 10000
    stats = df.agg(F.min("user_id"), F.max("user_id"), F.min("call_time"), F.max("call_time")).first()
    assert tuple(stats) == (1, 100, 0, 999)
    shares = {r[0]: r[1] / 10000 for r in df.groupBy("call_region").count().collect()}
    for region, weight in CALL_REGION_WEIGHTS.items():
        assert abs(shares[region] - weight / 100) < 0.02


def test_sample_tables_file_counts(spark, scratch):
    events = skew.read_city_events(spark, tables_dir("sf0.1"))
    root = str(scratch / "samples-default")
    skew.build_event_samples(spark, events, root)
    counts = {name: len(glob.glob(f"{root}/{name}/*.parquet")) for name in skew.SAMPLE_NAMES}
    assert counts == {"sample": 2, "sample_small": 1, "sample_big": 1, "sample_very_big": 1}
    small_files = str(scratch / "samples-small-files")
    rows = skew.build_event_samples(spark, events, small_files, max_file_bytes=20_000)
    assert len(glob.glob(f"{small_files}/sample_very_big/*.parquet")) > 1
    assert rows.count() == skew.read_samples(spark, root).count()


def test_compaction_spreads_big_dates(spark, scratch):
    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    target = str(scratch / "compacted-spread")
    skew.compact_city_events(events, target, files_per_date=1, max_file_bytes=50_000)
    back = spark.read.schema(schemas.CITY_EVENTS).parquet(target).select(*skew.EVENT_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))
    assert max(len(glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(f"{target}/date=*")) > 1


def test_streak_laws_on_real_charts(spark):
    from daybook.plans import charts

    for scale in ("sf0.01", "odd"):
        rows = charts.distinct_artist_rows(charts.read_tracks_raw(spark, tables_dir(scale)))
        adjacent = {r[0]: r[1] for r in charts.artist_adjacent_years(rows).collect()}
        repeat = {r[0]: r[1] for r in charts.artist_repeat_years(rows).collect()}
        assert repeat == {a: c for a, c in adjacent.items() if c >= 2}
        streak = {r[0]: r[1] for r in charts.artist_longest_streak(rows).collect()}
        assert set(streak) == set(adjacent)
        assert all(streak[a] <= adjacent[a] + 1 for a in streak)
        runs = charts.artist_year_runs(rows).groupBy("name_artist").agg(F.max("position").alias("p")).collect()
        assert all(streak[r.name_artist] == r.p + 1 for r in runs)


def test_distinct_city_counts_never_exceed_counts(spark):
    events = skew.read_city_events(spark, tables_dir("odd"))
    plain = {r[0]: r[1] for r in skew.city_event_counts(events).collect()}
    distinct = {r[0]: r[1] for r in skew.city_event_counts(events, distinct=True).collect()}
    assert set(plain) == set(distinct) and all(distinct[c] <= plain[c] for c in plain)


def test_histogram_equals_bucketizer(spark):
    from pyspark.ml.feature import Bucketizer

    from daybook.operators.aggregates import histogram

    raw = marketplace.read_shop_events(spark, tables_dir("sf0.1")).where("price IS NOT NULL")
    prices = raw.select("price").union(spark.createDataFrame([(2580.0,), (float("nan"),)], "price double"))
    ours = {r[0]: r[1] for r in histogram(prices, "price", 0.0, 10.0, 258).collect()}
    splits = [float(10 * i) for i in range(259)]
    bucketed = Bucketizer(splits=splits, inputCol="price", outputCol="bin", handleInvalid="keep").transform(prices)
    theirs = {r[0]: r[1] for r in bucketed.groupBy("bin").count().collect()}
    assert ours == theirs
    assert ours[258.0] == 1 and ours[257.0] >= 1


def test_heavy_hitters_find_the_hot_city(spark):
    from daybook.operators.aggregates import heavy_hitters

    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    assert heavy_hitters(events, "city", 0.05) == ["BIG_CITY"]
    assert heavy_hitters(events, "city", 1.0) == []
    hot = heavy_hitters(events, "city", 0.05)
    plain = {r[0]: r[1] for r in events.groupBy("city").count().collect()}
    assert {r[0]: r[1] for r in skew.city_counts_salted(events, 23, hot).collect()} == plain


def test_monthly_rollup_from_daily_sketches(spark):
    raw = marketplace.read_shop_events(spark, tables_dir("sf0.1"))
    events = marketplace.to_market_events(raw)
    got = marketplace.monthly_event_types_job(spark, tables_dir("sf0.1"))
    month = F.date_trunc("month", F.col("event_date")).cast("date").alias("month")
    exact = (
        events.where(F.col("event_date").isNotNull())
        .groupBy(month, "category_id", "event_type")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    )
    rows = got.join(exact, ["month", "category_id", "event_type"], "full").collect()
    assert all(r.event_count == r.n for r in rows)
    assert all(abs(r.distinct_customer_count - r.d) <= max(2, 0.05 * r.d) for r in rows)


def test_salted_buckets_match_a_brute_force_count(spark):
    import xxhash

    events = skew.read_city_events(spark, tables_dir("odd"))
    rows = events.collect()

    def salt(row, buckets=23):
        h = 42  # the seed Spark's xxhash64 starts from
        for c in skew.EVENT_COLUMNS:
            value = row[c]
            if value is not None:
                h = xxhash.xxh64_intdigest(value.encode("utf-8"), seed=h & 0xFFFFFFFFFFFFFFFF)
                h = h - (1 << 64) if h >= (1 << 63) else h
        return h % buckets

    expected = {}
    for row in rows:
        key = (salt(row), row.city)
        expected[key] = expected.get(key, 0) + 1
    got = {(r.salt, r.city): r["count"] for r in skew.salted_bucket_counts(events).collect()}
    assert got == expected


def test_profile_matches_the_files(spark):
    import os

    import pyarrow.parquet as pq

    from daybook.plans.profile import PROJECT_TABLES, profile_tables

    folder = tables_dir("sf0.01")
    got = {r.table_name: r for r in profile_tables(spark, folder).collect()}
    assert set(got) == set(PROJECT_TABLES)
    for name in PROJECT_TABLES:
        path = f"{folder}/{name}.parquet"
        meta = pq.ParquetFile(path)
        assert got[name].row_count == meta.metadata.num_rows
        assert got[name].size_bytes == os.path.getsize(path)
        assert got[name].columns == meta.schema_arrow.names
