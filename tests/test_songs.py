"""Artist circles, similar songs and popularity estimates against plain Python on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from daybook import schemas
from daybook.operators.components import linked_groups
from daybook.operators.ranks import values_at
from daybook.plans import charts, popularity
from tests.conftest import tables_dir


def tracks(spark, rows):
    """Song rows from (track_id, popularity, artists, release_date, audio values)."""
    rows = [(i, "n", known, 1, 0, artists, date, *audio) for i, known, artists, date, audio in rows]
    return spark.createDataFrame(rows, schemas.TRACKS_RAW)


def test_groups_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [("m", f"s{i}") for i in range(100)] + [("m", "m"), ("s1", "s2")]
    ring = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    links = chain + star + ring
    draw.shuffle(links)
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a string, b string")).collect()))
    want = {f"c{i:03}": "c000" for i in range(1, 201)} | {f"s{i}": "m" for i in range(100)} | {f"r{i}": "r0" for i in range(1, 9)}
    assert found == want
    assert linked_groups(spark.createDataFrame([], "a string, b string")).isEmpty()


def test_estimates_beat_the_mean_of_the_year(spark):
    raw = charts.read_tracks_raw(spark, tables_dir("sf0.01"))
    found = popularity.estimate_track_popularity(raw).collect()
    years = {r.track_id: (r.release_date or "")[:4] for r in raw.collect()}
    assert len(found) == len(years) and all(0 <= r.estimate <= 100 for r in found)
    known = [r for r in found if r.popularity is not None]
    groups = defaultdict(list)
    for row in known:
        groups[years[row.track_id]].append(row.popularity)
    overall = sum(r.popularity for r in known)

    def plain(row):
        same = groups[years[row.track_id]]
        total, count = (sum(same), len(same)) if len(same) > 1 else (overall, len(known))
        return (total - row.popularity) / (count - 1)

    assert sum((r.estimate - r.popularity) ** 2 for r in known) < sum((plain(r) - r.popularity) ** 2 for r in known)


def test_a_track_has_no_part_in_its_own_estimate(spark):
    draw = random.Random(5)
    rows = [(str(i), draw.randrange(101), f"['A{i % 9}', 'C']", str(1990 + i % 7), [draw.random() for _ in range(6)]) for i in range(150)]
    before, again = (dict(popularity.estimate_track_popularity(tracks(spark, rows)).select("track_id", "estimate").collect()) for _ in range(2))
    assert before == again
    rows[7] = ("7", 100 - rows[7][1], *rows[7][2:])
    after = dict(popularity.estimate_track_popularity(tracks(spark, rows)).select("track_id", "estimate").collect())
    assert after["7"] == before["7"] and after != before


def test_estimates_of_few_tracks(spark):
    rows = [("1", 5, None, None, [None] * 6), ("2", None, "[]", "n/a", [float("nan")] * 6)]
    assert sorted(map(tuple, popularity.estimate_track_popularity(tracks(spark, rows)).collect())) == [("1", 5, None), ("2", None, 5.0)]
    assert popularity.estimate_track_popularity(tracks(spark, [])).isEmpty()


def test_values_at_places(spark):
    draw = random.Random(6)
    values = [draw.choice([1, 1, 1, draw.randrange(1000)]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v int")
    places = [1, 2, 250, 400, 500]
    assert values_at(df, "v", places) == [sorted(values)[p - 1] for p in places]
