"""The command line runs a named job over a table folder."""

from __future__ import annotations

from pathlib import Path

import pytest

from daybook import cli
from daybook.plans import marketplace, skew
from daybook.session import checkpoint_root
from tests.conftest import tables_dir


def test_resolve_names_a_job():
    assert cli.resolve("plans.skew.city_event_counts_job") is skew.city_event_counts_job
    with pytest.raises(SystemExit):
        cli.resolve("city_event_counts_job")
    with pytest.raises(SystemExit):
        cli.resolve("plans.skew.no_such_job")


def test_run_writes_the_result(spark, scratch):
    out = str(scratch / "cli-out")
    cli.main(["plans.skew.city_event_counts_job", tables_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    expected = skew.city_event_counts_job(spark, tables_dir("sf0.001"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_tables_between_steps_are_deleted_after_the_result_is_written(spark, scratch):
    def left():
        return {path for path in Path(checkpoint_root(spark).removeprefix("file:")).glob("daybook/scratch/*")}

    before = left()
    skew.join_events_sample_job(spark, tables_dir("sf0.001"))
    kept = left() - before
    cli.main(["plans.skew.join_events_sample_job", tables_dir("sf0.001"), "--out", str(scratch / "cli-sample")])
    assert kept and left() == before | kept


def test_one_date_from_csv_into_kept_and_catalog_tables(spark, scratch):
    folder, target = scratch / "deliveries", str(scratch / "kept-events")
    lines = ["event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"]
    lines += [f"2019-11-{day} 10:00:00 UTC,view,1,2,a.b,x,1.5,{user},s" for day in (10, 11) for user in range(day)]
    folder.mkdir()
    (folder / "shop_events.csv").write_text("\n".join(lines) + "\n")
    job = "plans.marketplace.ingest_market_events_job"
    for day in ("2019-11-10", "2019-11-11", "2019-11-11"):
        cli.main([job, str(folder), "--dates", day, "--set", f"target={target}", "--table", "cli_events"])
    for events in (marketplace.read_market_events(spark, target), spark.table("cli_events")):
        assert sorted((str(r.event_date), r["count"]) for r in events.groupBy("event_date").count().collect()) == [("2019-11-10", 10), ("2019-11-11", 11)]
    spark.sql("DROP TABLE cli_events")


def test_parameters_are_those_of_the_job():
    assert cli.parameters(marketplace.hourly_sales_for_week_job, None, ["week=3"]) == {"week": 3}
    with pytest.raises(SystemExit):
        cli.parameters(skew.city_event_counts_job, ["2020-11-01"], [])
