"""Behaviour jobs on small rows with worked-out answers, and the order lake's extract."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.expressions import quoted_names
from daybook.plans import behaviour, charts, orders
from tests.conftest import plan_text, tables_dir


def test_pairs_of_long_sessions_are_complete_and_single(spark):
    draw = random.Random(1)
    sessions = {"long": range(300), "short": [1, 2, 5], "single": [9]} | {f"s{i}": draw.sample(range(300), 6) for i in range(40)}
    views = spark.createDataFrame([(s, p) for s, products in sessions.items() for p in products], "user_session string, product_id long")
    want = Counter(pair for products in sessions.values() for pair in combinations(sorted(products), 2))
    for part_size in (7, 256):
        found = Counter(map(tuple, behaviour.product_pairs(views, part_size).collect()))
        assert found == want


def test_pairs_of_one_long_session_are_dealt_over_tasks(spark):
    views = spark.range(60).selectExpr("'long' AS user_session", "id % 50 AS product_id")
    tasks = behaviour.product_pairs(views, 10).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(task["count"] for task in tasks) == 50 * 49 // 2


def events(spark, rows):
    rows = [(time and dt.datetime(2019, 10, *time), kind, product, 1, None, None, 1.0, user, session, time and dt.date(2019, 10, time[0]))
            for time, kind, product, user, session in rows]
    return spark.createDataFrame(rows, schemas.MARKET_EVENTS)


def test_related_products_count_sessions_once(spark):
    rows = [(None, "view", p, 1, s) for s, products in {"a": [1, 2, 2], "b": [1, 2, 3], None: [1, 9]}.items() for p in products]
    found = behaviour.related_products(events(spark, rows), k=1)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1), (2, 1, 2, 1), (3, 1, 1, 1)]


def test_products_without_an_id_or_a_companion_are_related_to_nothing(spark):
    rows = [(None, kind, p, 1, s) for kind, p, s in [("view", 1, "a"), ("view", None, "a"), ("cart", 2, "a"), ("view", 3, "b"), ("view", 3, "b")]]
    assert behaviour.related_products(events(spark, rows)).isEmpty()
    assert behaviour.related_products(events(spark, [])).isEmpty()


def test_only_what_follows_the_first_view_counts(spark):
    rows = [
        ((1, 9), "cart", 1, 7, "early"), ((1, 10), "view", 1, 7, "early"),
        ((1, 10), "view", 1, 7, "late"), ((2, 1), "cart", 1, 7, "late"), ((2, 1), "cart", 1, 7, "late"),
        ((1, 10), "view", 1, 7, "bought"), ((1, 10), "purchase", 1, 7, "bought"),
        ((1, 10), "purchase", 2, 7, "never viewed"), (None, "cart", 1, 7, "early"),
    ]
    assert [tuple(r) for r in behaviour.category_funnel_daily(events(spark, rows)).collect()] == [(dt.date(2019, 10, 1), 1, 3, 1, 1, 1)]


def test_sessions_count_different_products_once(spark):
    rows = [
        ((1, 10), "view", 2, 7, "s"), ((1, 10), "view", 2, 7, "s"), ((1, 9), "cart", None, 7, "s"), ((1, 11), "purchase", 3, 7, "s"),
        ((1, 8), "view", None, None, "s"), ((1, 8), "view", 5, 7, None), (None, "view", 4, 7, "s"),
    ]
    found = behaviour.shop_sessions(events(spark, rows)).select("user_id", "entry_product_id", "views", "carts", "purchases", "products", "revenue")
    assert {tuple(r) for r in found.collect()} == {(7, None, 2, 1, 1, 2, 1.0), (None, None, 1, 0, 0, 0, 0.0)}
    assert behaviour.shop_sessions(events(spark, [])).isEmpty()


def test_building_sessions_restores_the_sorting_setting(spark, scratch, monkeypatch):
    key, stored = "spark.sql.execution.useObjectHashAggregateExec", []
    cut = behaviour.cut_lineage
    monkeypatch.setattr(behaviour, "cut_lineage", lambda sessions: stored.append(plan_text(sessions)) or cut(sessions))
    before = spark.conf.get(key)
    behaviour.shop_sessions_job(spark, tables_dir("sf0.001"), str(scratch / "sessions"))
    assert "SortAggregate" in stored[0] and "ObjectHashAggregate" not in stored[0]
    assert spark.conf.get(key) == before


def test_cohorts_are_followed_over_weeks(spark):
    rows = [((day, 1), "purchase", 1, user, "s") for day, user in [(1, 1), (6, 1), (7, 1), (20, 1), (1, 2), (8, 3), (8, 3)]]
    rows += [((1, 1), "view", 1, 4, "s"), (None, "purchase", 1, 5, "s")]
    monday = dt.date(2019, 9, 30)
    assert sorted(map(tuple, behaviour.customer_retention(events(spark, rows)).collect())) == [
        (monday, 0, 2, 2, 1.0), (monday, 1, 1, 2, 0.5), (monday, 2, 1, 2, 0.5), (monday + dt.timedelta(7), 0, 1, 1, 1.0),
    ]


def test_quoted_names(spark):
    lists = {
        '["Ko\'ra", \'Lo, Mi\']': ["Ko'ra", "Lo, Mi"], "[]": [], "['']": [""], None: None,
        '[\'The "X" Band\', "D\'A, \'n\' "]': ['The "X" Band', "D'A, 'n' "], '["It\'s "so" far", \'B\']': ['It\'s "so" far', "B"],
    }
    rows = spark.createDataFrame([(text,) for text in lists], "artists string")
    assert {r.artists: r.names for r in rows.select("artists", quoted_names("artists").alias("names")).collect()} == lists


def test_artists_count_a_track_once(spark):
    def track(i, artists, year, popularity):
        return (i, "n", popularity, 1, 0, artists, year, *[0.5] * 6)

    rows = [track("1", "['A', 'B', 'A']", "1999", 0), track("1", "['A', 'B', 'A']", "1999", 0), track("2", "['A', 'C']", "n/a", 5), track("3", "['D']", None, None)]
    found = charts.artist_catalogue(spark.createDataFrame(rows, schemas.TRACKS_RAW))
    assert sorted(map(tuple, found.collect())) == [("A", 2, 1999, 1999, 2, 2.5), ("B", 1, 1999, 1999, 1, 0.0), ("C", 1, None, None, 1, 5.0), ("D", 1, None, None, 0, None)]


def test_order_lake_holds_copies_and_the_extract(spark, scratch):
    target = str(scratch / "orders")
    wide = orders.wide_order_lines_job(spark, tables_dir("sf0.001"), "l_quantity > 40", target)
    assert wide.count() == spark.read.parquet(f"{target}/lineitem").count()
    extract = spark.read.parquet(f"{target}/extract")
    assert extract.columns == wide.columns and extract.count() == wide.where("l_quantity > 40").count() > 0
    for name in orders.SOURCE_TABLES:
        source = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet")
        copy = spark.read.parquet(f"{target}/{name}")
        assert copy.schema == source.schema and copy.exceptAll(source).isEmpty() and copy.count() == source.count()
