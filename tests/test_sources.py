"""Scans of delivered files: quoted CSV, drop folders with stray and header-only files."""

from __future__ import annotations

import datetime as dt

from daybook.plans import charts, marketplace
from daybook.sources.files import list_drop_files, read_call_lines


def test_tracks_csv_keeps_quoted_fields(spark, scratch):
    folder = scratch / "tracks-csv"
    folder.mkdir()
    # Made-up song rows in the delivery's CSV layout, quotes and commas inside fields.
    text = (
        "track_id,name,popularity,duration_ms,explicit,artists,release_date,"
        "danceability,energy,speechiness,acousticness,liveness,valence\n"
        'a1,"Hello, World",50,1000,0,"[\'A, Jr.\', \'B\']",1999-05-01,0.1,0.2,0.3,0.4,0.5,0.6\n'
        'a2,"Say ""hi""",40,1000,1,"[""Ko\'ra""]",n/a,0.1,0.2,0.3,0.4,0.5,0.6\n'
        "a3,Plain,,1000,0,[],2001,,,,,,\n"
    )
    (folder / "tracks.csv").write_text(text)
    raw = charts.read_tracks_csv(spark, str(folder))
    assert raw.count() == 3
    rows = {r.track_id: r for r in raw.collect()}
    assert rows["a1"].name == "Hello, World" and rows["a2"].name == 'Say "hi"'
    assert rows["a3"].popularity is None and rows["a3"].danceability is None
    names = sorted((r.name, r.name_artist, r.release_year) for r in charts.artist_rows(raw).collect())
    assert names == [
        ("Hello, World", "A", 1999),
        ("Hello, World", "B", 1999),
        ("Hello, World", "Jr.", 1999),
        ("Plain", "", 2001),
        ('Say "hi"', '"Kora"', None),
    ]


def test_shop_events_csv_parses_times(spark, scratch):
    folder = scratch / "shop-csv"
    folder.mkdir()
    # Made-up marketplace rows, one with an unreadable time.
    text = (
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        "2019-10-01 00:00:00 UTC,view,1,2,a.b,x,1.5,7,s1\n"
        "n/a,purchase,1,2,,,0,7,\n"
    )
    (folder / "2019-Oct.csv").write_text(text)
    events = marketplace.to_market_events(marketplace.read_shop_events_csv(spark, str(folder)))
    got = sorted((r.event_type, r.event_date, r.category_code) for r in events.collect())
    assert got == [("purchase", None, None), ("view", dt.date(2019, 10, 1), "a.b")]


def test_empty_drop_folder_gives_empty_frames(spark, scratch):
    root = scratch / "drop-empty"
    root.mkdir()
    assert read_call_lines(spark, str(root)).count() == 0
    assert list_drop_files(spark, str(root)).count() == 0


def test_catalog_tables_are_written_and_profiled(spark):
    from daybook.plans.profile import profile_catalog
    from daybook.sources.tables import write_table

    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    write_table(df, "profile_check.pairs", partition_by=["k"])
    write_table(df.limit(1), "profile_check.one", mode="overwrite")
    rows = {r.table_name: r for r in profile_catalog(spark, "profile_check").collect()}
    assert set(rows) == {"pairs", "one"}
    assert rows["pairs"].row_count == 3 and rows["one"].row_count == 1
    assert rows["pairs"].columns == ["v", "k"]
    assert rows["pairs"].size_bytes > 0
