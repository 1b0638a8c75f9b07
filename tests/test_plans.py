"""Physical plans: pushed filters, requested joins, early top-n cuts, no Python, no global windows."""

from __future__ import annotations

import re

import pytest

from daybook.plans import behaviour, charts, marketplace, skew
from tests.conftest import plan_text, tables_dir

SF = tables_dir("sf0.01")


def test_chart_cuts_each_year_before_the_shuffle(spark):
    plan = plan_text(charts.yearly_chart_job(spark, SF))
    assert "WindowGroupLimit" in plan
    plan = plan_text(charts.yearly_chart_with_ties_job(spark, SF))
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" not in plan


def test_join_hints_give_the_requested_strategy(spark):
    events = skew.read_city_events(spark, SF)
    assert "BroadcastHashJoin" in plan_text(skew.join_events_sample(events, "broadcast"))
    merge = plan_text(skew.join_events_sample(events, "sort_merge"))
    assert "SortMergeJoin" in merge and "BroadcastHashJoin" not in merge


@pytest.mark.parametrize("job", [marketplace.event_duplicate_audit_job, marketplace.distinct_events_job])
def test_equal_rows_meet_before_they_are_held_in_memory(spark, job):
    tree = plan_text(job(spark, SF)).split("\n\n")[0]
    assert tree.count("hashpartitioning") <= 1 and tree.count("Exchange") == (2 if job is marketplace.event_duplicate_audit_job else 1)
    # the tree is printed from the result down to the scan
    assert "HashAggregate" not in tree[tree.rindex("Exchange") :] and "HashAggregate" in tree


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(marketplace.purchase_price_histogram_job(spark, SF))
    assert re.search(r"PushedFilters: \[.*StringStartsWith\(event_time,2019-11-10\)", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(event_type,purchase\)", plan)
    plan = plan_text(skew.city_event_counts_job(spark, SF))
    assert "EqualTo(date,2020-11-01)" in plan
    assert "ReadSchema: struct<event_id:string,date:string,city:string>" in plan


def test_hot_counts_aggregate_before_the_shuffle(spark):
    plan = plan_text(skew.city_event_counts_job(spark, SF))
    assert "partial_count" in plan


def test_events_are_shuffled_once_to_build_sessions(spark):
    tree = plan_text(behaviour.shop_sessions(behaviour.read_events(spark, SF))).split("\n\n")[0]
    assert tree.count("Exchange") == 1
    # the tree is printed from the result down to the scan: each scan task combines its rows first
    assert "Aggregate" in tree[tree.index("Exchange") :]


def test_views_are_shuffled_once_and_not_joined_to_relate_products(spark, monkeypatch):
    trees, cut = [], behaviour.cut_lineage
    monkeypatch.setattr(behaviour, "cut_lineage", lambda df: trees.append(plan_text(df).split("\n\n")[0]) or cut(df))
    trees.append(plan_text(behaviour.related_products_job(spark, SF)).split("\n\n")[0])
    # first the products of each session; then its pairs dealt over tasks, counts of pairs and ranks
    assert [tree.count("Exchange") for tree in trees] == [1, 3]
    assert all(tree.count("Scan") == 1 and "Join" not in tree and "ObjectHashAggregate" not in tree for tree in trees)


def test_longest_streak_reads_the_songs_once(spark):
    assert plan_text(charts.artist_longest_streak_job(spark, SF)).count("ReadSchema") == 1


def test_ingested_table_prunes_dates(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    target = str(scratch / "pruned-events")
    marketplace.ingest_market_events(marketplace.read_shop_events(spark, tables_dir("sf0.001")), target)
    one_day = marketplace.read_market_events(spark, target).where(F.col("event_date") == dt.date(2019, 10, 3))
    plan = plan_text(one_day)
    assert re.search(r"PartitionFilters: \[.*event_date", plan)
    daily = marketplace.event_types_daily(one_day)
    assert re.search(r"PartitionFilters: \[.*event_date", plan_text(daily))
    assert daily.count() > 0


def test_profile_has_the_declared_schema(spark):
    from daybook import schemas
    from daybook.plans import profile

    got = [(f.name, f.dataType) for f in profile.profile_tables_job(spark, SF).schema.fields]
    assert got == [(f.name, f.dataType) for f in schemas.PROFILE.fields]


def test_the_sample_of_a_join_is_broadcast_by_its_own_size(spark):
    """With a threshold between the sizes of the sample and of the events, planned without adaptive help."""
    events = skew.read_city_events(spark, tables_dir("sf0.01"))
    threshold, adaptive = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for strategy in ("auto", "salted"):
            plan = plan_text(skew.join_events_sample(events, strategy))
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
