"""Jobs on small hand-built inputs whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.joins import join_auto, join_broadcast, join_salted, join_sort_merge
from daybook.plans import charts, marketplace
from tests.conftest import plan_text


def shop_rows(spark, rows):
    """Marketplace rows from (event_time, event_type, brand, price) tuples; other columns fixed."""
    full = [(t, e, 1, 2, "a.b", b, p, 7, "s") for t, e, b, p in rows]
    return spark.createDataFrame(full, schemas.SHOP_EVENTS)


def test_brand_split_is_case_sensitive_and_null_is_other(spark):
    raw = shop_rows(
        spark,
        [
            ("2019-10-01 00:00:00 UTC", "purchase", "apple", 1.0),
            ("2019-10-01 00:00:00 UTC", "purchase", "Apple", 1.0),
            ("2019-10-01 00:00:00 UTC", "purchase", None, 1.0),
            ("2019-10-01 00:00:00 UTC", "view", "apple", 1.0),
        ],
    )
    got = [tuple(r) for r in marketplace.brand_purchase_split(raw).collect()]
    assert got == [("true", 1), ("false", 2)]


def test_hourly_running_revenue_and_daily_average(spark):
    raw = shop_rows(
        spark,
        [
            ("2019-11-01 00:10:00 UTC", "purchase", "x", 10.0),
            ("2019-11-02 00:20:00 UTC", "purchase", "x", 30.0),
            ("2019-11-01 01:00:00 UTC", "purchase", "x", 80.0),
        ],
    )
    events = marketplace.to_market_events(raw)
    running = {r[0]: (r[1], r[2]) for r in marketplace.hourly_running_revenue(events).collect()}
    assert running == {0: (40.0, 2), 1: (40.0, 1)}
    daily = {(r[0], r[1]): (r[2], r[3]) for r in marketplace.hourly_daily_average(events).collect()}
    assert daily == {(11, 0): (1.0, 20.0), (11, 1): (0.5, 40.0)}


def test_hourly_running_revenue_skips_null_prices_in_the_mean(spark):
    raw = shop_rows(
        spark,
        [
            ("2019-11-01 00:10:00 UTC", "purchase", "x", 10.0),
            ("2019-11-01 00:20:00 UTC", "purchase", "x", None),
            ("n/a", "purchase", "x", 4.0),
        ],
    )
    got = {r[0]: (r[1], r[2]) for r in marketplace.hourly_running_revenue(marketplace.to_market_events(raw)).collect()}
    assert got == {0: (20.0, 2), None: (4.0, 1)}


def test_histogram_job_filters_one_day(spark):
    raw = shop_rows(
        spark,
        [
            ("2019-11-10 10:00:00 UTC", "purchase", "x", 2580.0),
            ("2019-11-10 10:00:00", "purchase", "x", 5.0),
            ("2019-11-11 10:00:00 UTC", "purchase", "x", 15.0),
            ("2019-11-10 10:00:00 UTC", "view", "x", 15.0),
            ("2019-11-10 10:00:00 UTC", "purchase", "x", None),
        ],
    )
    got = [tuple(r) for r in marketplace.purchase_price_histogram(marketplace.to_market_events(raw)).collect()]
    assert got == [(None, 0), (0.0, 1), (257.0, 1)]


def test_quarantine_reasons(spark):
    raw = shop_rows(
        spark,
        [
            (None, "view", "x", 1.0),
            ("  ", "view", "x", 1.0),
            ("n/a", "view", "x", 1.0),
            ("2019-11-31 25:61:00 UTC", "view", "x", 1.0),
            ("2019-11-30 23:59:59", "view", "x", 1.0),
        ],
    )
    got = [r.reason for r in marketplace.bad_events(raw).collect()]
    assert got == ["missing_time", "missing_time", "bad_time", "bad_time"]


def test_top_brands_break_ties_by_cat_1_then_brand_nulls_last(spark):
    groups = [("x.k", "b1", 2), ("y.k", "b0", 2), ("x.k", None, 2), ("x.k", "b2", 1)]
    rows = [(c, b) for c, b, n in groups for _ in range(n)]
    full = [("2019-10-01 00:00:00", "view", 1, 2, c, b, 1.0, 7, "s") for c, b in rows]
    raw = spark.createDataFrame(full, schemas.SHOP_EVENTS)
    got = [(r.cat_1, r.brand, r.rank) for r in marketplace.top_brands_per_category(raw).collect()]
    assert got == [("x", "b1", 1), ("x", None, 2), ("y", "b0", 3)]


def track_rows(spark, rows):
    """Song rows from (name, popularity, artists, release_date) tuples; audio columns fixed."""
    full = [(f"t{i}", n, p, 1000, 0, a, d, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6) for i, (n, p, a, d) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TRACKS_RAW)


@pytest.fixture(scope="module")
def streak_rows(spark):
    # Made-up artists: A charts in 2000-02, 2005-07 and 2010; B in 2000-01; C in 2003.
    years = {"A": [2000, 2001, 2002, 2005, 2006, 2007, 2010], "B": [2000, 2001], "C": [2003]}
    rows = [(f"song {a} {y}", 50, f"['{a}']", str(y)) for a, ys in years.items() for y in ys]
    rows.append(("song D", 40, "['D']", "n/a"))
    return charts.distinct_artist_rows(track_rows(spark, rows))


def test_streak_family(streak_rows):
    adjacent = {r[0]: r[1] for r in charts.artist_adjacent_years(streak_rows).collect()}
    assert adjacent == {"A": 4, "B": 1, "C": 0, "D": 0}
    repeat = {r[0]: r[1] for r in charts.artist_repeat_years(streak_rows).collect()}
    assert repeat == {"A": 4}
    streak = {r[0]: r[1] for r in charts.artist_longest_streak(streak_rows).collect()}
    assert streak == {"A": 3, "B": 2, "C": 1, "D": 0}
    lists = {r[0]: r[1] for r in charts.artist_chart_year_lists(streak_rows).collect()}
    assert lists["A"] == [2000, 2001, 2002, 2005, 2006, 2007, 2010]
    assert lists["D"] == []


def test_active_years_counts_null_year_once(spark):
    rows = [
        ("a", 10, "['A']", "2000"),
        ("b", 10, "['A']", "2001"),
        ("c", 10, "['A']", "n/a"),
        ("d", 10, "['A']", None),
        ("e", 0, "['A']", "2005"),
        ("f", None, "['A']", "2006"),
    ]
    got = {r[0]: r[1] for r in charts.artist_active_years(track_rows(spark, rows)).collect()}
    assert got == {"A": 3}


def test_chart_with_ties_can_exceed_n(spark):
    rows = [(f"s{i}", p, "['A', 'B']", "2000") for i, p in enumerate([90, 80, 80, 70])]
    ties = charts.yearly_chart_with_ties(charts.distinct_artist_rows(track_rows(spark, rows)), n=3)
    assert ties.count() == 6  # the duet doubles every row; the 80s tie at rank 3
    numbered = charts.yearly_chart(charts.distinct_artist_rows(track_rows(spark, rows)), n=3)
    assert [r.position for r in numbered.orderBy("position").collect()] == [1, 2, 3]


def test_joins_agree_and_never_match_null_keys(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    results = [
        join_auto(left, right, "k"),
        join_broadcast(left, right, "k"),
        join_sort_merge(left, right, "k"),
        join_salted(left, right, "k", ["x"], 5),
        join_salted(left, right, "k"),
    ]
    expected = sorted([("x", 1), ("x", 1), ("x", 2), ("x", 2)])
    for df in results:
        assert df.columns == ["k", "v"]
        assert sorted(tuple(r) for r in df.collect()) == expected


def test_broadcast_falls_back_above_the_size_limit(spark):
    left = spark.range(100).select(F.col("id").cast("string").alias("k"))
    right = spark.range(50).select(F.col("id").cast("string").alias("k"))
    plan = plan_text(join_broadcast(left, right, "k", max_bytes=10))
    assert "SortMergeJoin" in plan
    assert join_broadcast(left, right, "k", max_bytes=10).count() == 50


def test_chart_with_ties_equals_the_window_rank(spark):
    from daybook.operators.windows import top_n_with_ties
    from tests.conftest import tables_dir

    rows = charts.distinct_artist_rows(charts.read_tracks_raw(spark, tables_dir("odd")))
    rated = rows.where((F.col("popularity") >= 1) & (F.col("popularity") <= 100))
    for n in (1, 5, 100):
        by_window = top_n_with_ties(rated, "release_year", [F.col("popularity").desc()], n, "rank").select(
            "release_year", "rank", "name", "name_artist", "popularity"
        )
        got = sorted(repr(tuple(r)) for r in charts.yearly_chart_with_ties(rows, n).collect())
        assert got == sorted(repr(tuple(r)) for r in by_window.collect())


def test_salted_join_finds_hot_keys_itself(spark):
    left = spark.range(2000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    right = spark.createDataFrame([("hot",), ("5",), ("19",)], "k string")
    plain = sorted(tuple(r) for r in join_auto(left, right, "k").collect())
    salted = join_salted(left, right, "k", buckets=7, hot_share=0.5)
    assert sorted(tuple(r) for r in salted.collect()) == plain
