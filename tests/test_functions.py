"""Column helpers and small operators on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from daybook.functions.expressions import (
    adjacent_pairs,
    case_label,
    category_levels,
    keyed_uniform,
    leading_year,
    parse_event_time,
    salt_bucket,
    skewed_label,
    split_name_list,
    week_of_month,
)
from daybook.operators.aggregates import (
    collect_by,
    count_by,
    count_groups,
    duplicate_audit,
    global_stats,
    histogram,
    salted_count,
    sum_by_key,
    word_count,
)
from daybook.operators.windows import consecutive_runs, gap_to_previous, running_stats, top_n_rows, top_n_with_ties


def test_parse_event_time_reads_first_19_characters(spark):
    rows = [
        ("2019-10-01 00:28:59 UTC",),
        ("2019-10-01 00:28:59",),
        ("2019-11-31 25:61:00 UTC",),
        ("0000-00-00 00:00:00 UTC",),
        ("n/a",),
        ("",),
        ("2019-10-01",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    want = dt.datetime(2019, 10, 1, 0, 28, 59)
    assert got == [want, want, None, None, None, None, None, None]


def test_week_of_month_starts_weeks_on_sunday(spark):
    days = ["2019-11-02", "2019-11-03", "2019-11-09", "2019-11-10", "2019-10-06", "2019-10-12", "2019-10-05"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    assert [r[0] for r in df.select(week_of_month("d")).collect()] == [1, 2, 2, 3, 2, 2, 1]


def test_category_levels(spark):
    df = spark.createDataFrame([("a.b.c.d",), ("a.b",), (None,)], "c string")
    got = [tuple(r) for r in df.select(*category_levels("c")).collect()]
    assert got == [("a", "b", "c"), ("a", "b", None), (None, None, None)]


def test_leading_year(spark):
    df = spark.createDataFrame([("1999",), ("1999-05-01",), ("n/a",), ("",), (None,)], "d string")
    assert [r[0] for r in df.select(leading_year("d")).collect()] == [1999, 1999, None, None, None]


def test_split_name_list_keeps_the_literal_quirks(spark):
    # Made-up artist names for the test.
    rows = [("['A', 'B']",), ("['A, Jr.']",), ('["O\'Day"]',), ("[]",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = [r[0] for r in df.select(split_name_list("a")).collect()]
    assert got == [["A", "B"], ["A", "Jr."], ['"ODay"'], [""], None]
    exploded = df.select(F.explode(split_name_list("a")).alias("n"))
    assert sorted(r[0] for r in exploded.collect()) == sorted(['"ODay"', "", "A", "A", "B", "Jr."])


def test_adjacent_pairs(spark):
    df = spark.createDataFrame([([2001, 2000, 2001, 2002, 2005, 2006],), ([],), ([2000, None, 2001],)], "y array<int>")
    assert [r[0] for r in df.select(adjacent_pairs("y")).collect()] == [3, 0, 1]


def test_skewed_label(spark):
    df = spark.createDataFrame([(0.0,), (0.8999,), (0.9,), (0.95,), (0.99999,)], "r double")
    got = [r[0] for r in df.select(skewed_label("r")).collect()]
    assert got == ["BIG_CITY", "BIG_CITY", "SMALL_CITY_0", "SMALL_CITY_50", "SMALL_CITY_100"]


def test_case_label_null_falls_to_default(spark):
    df = spark.createDataFrame([("apple",), ("Apple",), (None,)], "b string")
    label = case_label([(F.col("b") == "apple", "true")], "false")
    assert [r[0] for r in df.select(label).collect()] == ["true", "false", "false"]


def test_keyed_uniform_is_stable_and_in_range(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a = [r[0] for r in df.select(keyed_uniform("k", 7)).collect()]
    b = [r[0] for r in df.repartition(5).orderBy("k").select(keyed_uniform("k", 7)).collect()]
    assert all(0.0 <= x < 1.0 for x in a)
    assert sorted(a) == sorted(b)
    assert 0.4 < sum(a) / len(a) < 0.6


def test_salt_bucket_range(spark):
    df = spark.range(5000).select(salt_bucket(["id"], 23).alias("s"))
    values = {r[0] for r in df.distinct().collect()}
    assert values == set(range(23))


def test_histogram_edges(spark):
    rows = [(0.0,), (9.99,), (10.0,), (2580.0,), (float("nan"),), (None,)]
    df = spark.createDataFrame(rows, "p double")
    got = [tuple(r) for r in histogram(df, "p", 0.0, 10.0, 258).collect()]
    assert got == [(None, 0), (0.0, 2), (1.0, 1), (257.0, 1), (258.0, 1)]


@pytest.mark.parametrize("bad", [-1.0, 2580.5])
def test_histogram_out_of_range_raises_or_drops(spark, bad):
    df = spark.createDataFrame([(5.0,), (bad,)], "p double")
    with pytest.raises(Exception):
        histogram(df, "p", 0.0, 10.0, 258).collect()
    got = [tuple(r) for r in histogram(df, "p", 0.0, 10.0, 258, on_out_of_range="drop").collect()]
    assert got == [(0.0, 1)]


def test_word_count_splits_on_single_spaces(spark):
    df = spark.createDataFrame([("a b",), ("ab abc",), ("abc a b ac abc ab",), (None,), ("x  y",)], "t string")
    got = {r[0]: r[1] for r in word_count(df, "t").collect()}
    assert got == {"a": 2, "ab": 2, "abc": 3, "ac": 1, "b": 2, "x": 1, "": 1, "y": 1}


def test_sum_by_key_sorted(spark):
    df = spark.createDataFrame([(1, 2), (3, 4), (1, 5), (3, 10), (4, 6)], "k int, v int")
    assert [tuple(r) for r in sum_by_key(df, "k", "v").collect()] == [(1, 7), (3, 14), (4, 6)]


def test_counts_keep_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), (None, 2)], "k string, v int")
    got = {r[0]: r[1] for r in count_by(df, "k").collect()}
    assert got == {"a": 2, None: 2}
    got = {r[0]: r[1] for r in count_by(df, "k", "v").collect()}
    assert got == {"a": 1, None: 2}
    got = {r[0]: r[1] for r in count_groups(df, "k", "v").collect()}
    assert got == {"a": 1, None: 1}


def test_salted_count_equals_plain_count(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    plain = {r[0]: r[1] for r in count_by(df, "k").collect()}
    for hot in (None, ["hot"]):
        salted = {r[0]: r[1] for r in salted_count(df, "k", 23, hot).collect()}
        assert salted == plain


def test_global_stats(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "p double")
    assert tuple(global_stats(df, ["p"]).first()) == (1.0, 3.0, 4.0, 2)


def test_collect_by_keeps_repeats_drops_nulls(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("a", None), ("b", None)], "k string, v int")
    got = {r[0]: r[1] for r in collect_by(df, "k", "v").collect()}
    assert got == {"a": [1, 3, 3], "b": []}


def test_duplicate_audit_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "X")], "a int, b string")
    assert tuple(duplicate_audit(df).first()) == (4, 3, 1)


def test_top_n_rows_and_with_ties(spark):
    df = spark.createDataFrame([("g", 9), ("g", 8), ("g", 8), ("g", 7)], "g string, s int")
    assert top_n_rows(df, "g", [F.col("s").desc()], 2).count() == 2
    assert top_n_with_ties(df, "g", [F.col("s").desc()], 2).count() == 3


def test_gap_to_previous_and_runs(spark):
    rows = [("A", y) for y in (2000, 2001, 2002, 2005, 2006, 2007, 2010)] + [("B", None), ("B", 2001)]
    df = spark.createDataFrame(rows, "a string, y int")
    gaps = {(r.a, r.y): (r.previous, r.gap) for r in gap_to_previous(df, "a", "y").collect()}
    assert gaps[("A", 2000)] == (None, None)
    assert gaps[("A", 2005)] == (2002, 3)
    assert gaps[("B", 2001)] == (None, None)
    runs = consecutive_runs(df.where("y is not null"), "a", "y").collect()
    runs = {(r.a, r.y): (r.run_start, r.position) for r in runs}
    assert runs[("A", 2002)] == (2000, 2)
    assert runs[("A", 2005)] == (2005, 0)
    assert runs[("A", 2010)] == (2010, 0)


def test_running_stats_include_peers(spark):
    df = spark.createDataFrame([("m", 0, 10.0), ("m", 0, 30.0), ("m", 1, 80.0)], "m string, h int, p double")
    got = sorted((r.h, r.running_mean, r.running_count) for r in running_stats(df, "m", "h", "p").collect())
    assert got == [(0, 20.0, 2), (0, 20.0, 2), (1, 40.0, 3)]
    assert not math.isnan(got[0][1])


def test_scale_settings_apply(spark):
    from daybook.session import scale_settings

    settings = scale_settings(input_bytes=100 * 1024**4)
    assert int(settings["spark.sql.shuffle.partitions"]) == 400 * 1024
    assert scale_settings()["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_week_of_month_matches_a_calendar_on_every_day(spark):
    import calendar

    start = dt.date(2000, 1, 1)
    days = spark.range(0, 11323).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", week_of_month("d").alias("w")).collect()}
    for d, w in got.items():
        first_column = (calendar.weekday(d.year, d.month, 1) + 1) % 7  # Sunday is column 0
        assert w == (d.day + first_column - 1) // 7 + 1, d
    assert len(got) == 11323


def test_redistribute_keeps_rows(spark):
    from daybook.operators.rows import redistribute

    df = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    for out in (redistribute(df, 5, ["k"]), redistribute(df, 3), redistribute(df, 2, shuffle=False)):
        assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    hashed = redistribute(df, 5, ["k"]).withColumn("p", F.spark_partition_id())
    assert hashed.select("p").distinct().count() <= 5
    assert hashed.groupBy("k").agg(F.count_distinct("p").alias("n")).where("n > 1").count() == 0
    merged = redistribute(df.repartition(6), 2, shuffle=False).withColumn("p", F.spark_partition_id())
    assert merged.select("p").distinct().count() == 2
    with pytest.raises(ValueError):
        redistribute(df, 2, ["k"], shuffle=False)


def test_time_parts_and_hash_id(spark):
    import hashlib

    from daybook.functions.expressions import hash_id, time_parts

    df = spark.createDataFrame([(dt.datetime(2019, 11, 3, 17, 5, 0), 42)], "ts timestamp_ntz, id long")
    hour, month = time_parts("ts")
    row = df.select(hour, month, hash_id("id")).first()
    assert (row[0], row[1]) == (17, 11)
    assert row[2] == hashlib.sha256(b"42").hexdigest()


def test_query_view_binds_parameters(spark):
    from daybook.sources.files import query_view

    df = spark.createDataFrame([(dt.date(2019, 10, 1), 1), (dt.date(2019, 10, 2), 2)], "d date, v int")
    out = query_view(spark, df, "daily_values", "SELECT sum(v) AS s FROM daily_values WHERE d = :day",
                     {"day": dt.date(2019, 10, 2)})
    assert out.first().s == 2
