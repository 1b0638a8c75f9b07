"""Estimates of song popularity, each learned from all other songs only.

An estimate starts at the mean popularity of the release year's other songs and adds what
the song's artists and audio values tell.  How much they tell is fitted by least
squares.  Songs are dealt over folds: the weights for a fold come from songs outside it, and even
the means behind those weights leave the fold out.  So no song has a part in its own estimate.

Sums are whole numbers, so they are exact and the same in every run.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.expressions import leading_year, quoted_names
from daybook.plans.charts import read_tracks_raw
from daybook.schemas import AUDIO_COLUMNS
from daybook.session import cut_lineage

FOLDS = 5
#: A year's mean is drawn to the mean of all songs as if it had so many more songs of that mean; the fit picks one.
YEAR_WEIGHTS = (0, 4, 20)
#: The same for an artist's songs.
ARTIST_WEIGHT = 5
#: How many songs' worth of evidence hold the fitted weights at zero; ``None`` leaves them at zero.
PENALTIES = (None, 10, 100, 1000)
#: Fitted weights must save the squared error of so many songs, as smaller gains are often chance.
LEAST_GAIN = 10
#: With fewer known songs nothing is fitted.
LEAST_SONGS = 50
BASES = [f"year_{weight}" for weight in YEAR_WEIGHTS]
EXTRAS = ["constant", "artists", *AUDIO_COLUMNS]


def fold_sums(name: str) -> list[Column]:
    """Sum and number of known popularities in each fold, and a last entry of 0."""
    inside = [F.when(F.col("fold") == fold, F.col("popularity")) for fold in range(FOLDS)]
    return [
        F.array(*[F.coalesce(F.sum(value), F.lit(0)) for value in inside], F.lit(0)).alias(f"{name}_sums"),
        F.array(*[F.count(value) for value in inside], F.lit(0)).alias(f"{name}_counts"),
    ]


def others(name: str, without: Column) -> tuple[Column, Column]:
    """Sum and number over the group's other songs outside fold ``without`` (``FOLDS``: all folds)."""

    def rest(column: str, own: Column) -> Column:
        return F.aggregate(column, F.lit(0).cast("long"), lambda total, part: total + part) - F.col(column)[without] - own

    known = F.when(F.col("popularity").isNull(), 0).otherwise(1)
    return rest(f"{name}_sums", F.coalesce("popularity", F.lit(0))), rest(f"{name}_counts", known)


def artist_lift(without: Column) -> Column:
    """By how many hundredths an artist's other songs exceed the mean of all songs."""
    total, count = others("artist", without)
    mean = F.try_divide(*others("all", without))
    return F.coalesce(F.round(100 * (total - mean * count) / (count + ARTIST_WEIGHT)), F.lit(0)).cast("long")


def with_clues(songs: DataFrame) -> DataFrame:
    """What is known of each song from others outside fold ``without``, and its audio values."""
    (all_sum, all_count), (total, count) = others("all", F.col("without")), others("year", F.col("without"))
    songs = songs.withColumns({"mean": F.try_divide(all_sum, all_count), "total": total, "count": count})
    years = {f"year_{w}": F.coalesce(F.try_divide(F.col("total") + w * F.col("mean"), F.col("count") + w), "mean") for w in YEAR_WEIGHTS}
    audio = {c: F.when(F.col(c).between(0, 1), F.col(c) - 0.5).otherwise(0.0) for c in AUDIO_COLUMNS}
    return songs.withColumns(years | audio | {"constant": F.lit(1.0), "artists": F.col("lifts")[F.col("without")] / 100})


def products(songs: DataFrame) -> np.ndarray:
    """Sums of products of popularity and clues, by fold left out and fold of the song, in hundredths."""
    columns = ["popularity", *BASES, *EXTRAS]
    versions = songs.where("popularity IS NOT NULL").withColumn("without", F.explode(F.array(*map(F.lit, range(FOLDS)))))
    rounded = F.array(*[F.round(100 * F.col(c)).cast("long") for c in columns]).alias("clues")
    versions = with_clues(versions.where("without != fold")).select("without", "fold", rounded)
    factors = versions.select("without", "fold", "clues", F.posexplode("clues").alias("row", "factor"))
    by_column = [F.sum(F.col("factor") * F.col("clues")[c]) for c in range(len(columns))]
    sums = factors.groupBy("without", "fold", "row").agg(F.array(*by_column).alias("sums"))
    found = np.zeros((FOLDS, FOLDS, len(columns), len(columns)))
    for row in sums.collect():
        found[row["without"], row["fold"], row["row"]] = row["sums"]
    return found


def fitted(sums: np.ndarray, base: int, penalty: int | None) -> np.ndarray:
    """Weights of popularity and all clues whose sum is the error of the estimate."""
    weights = np.zeros(len(sums))
    weights[0], weights[1 + base] = 1, -1
    if penalty is not None:
        extras = slice(1 + len(BASES), None)
        square = sums[extras, extras]
        songs = square[0, 0] / 100**2
        held = np.diag(square.diagonal() * penalty / max(songs, 1) + 1)
        weights[extras] = -np.linalg.solve(square + held, sums[extras] @ weights)
    return weights


def best_weights(sums: np.ndarray, without: int) -> np.ndarray:
    """The weights for fold ``without``: the kind that errs least on each other fold when fitted to the rest."""
    folds = [fold for fold in range(FOLDS) if fold != without]
    constant = 1 + len(BASES)
    songs = sums[folds, constant, constant].sum() / 100**2

    def error(choice: tuple[int, int | None]) -> float:
        tried = [(sums[fold], fitted(sum(sums[other] for other in folds if other != fold), *choice)) for fold in folds]
        squared = sum(weights @ held_out @ weights for held_out, weights in tried)
        return squared if choice[1] is None else squared * (1 + LEAST_GAIN / songs)

    return fitted(sums[folds].sum(axis=0), *min(product(range(len(BASES)), PENALTIES), key=error))


def estimate_track_popularity(raw: DataFrame, seed: int = 1) -> DataFrame:
    """Each song with its popularity and an estimate from 0 to 100: ``track_id, popularity, estimate``.

    Rows with equal ``track_id`` are copies and count once.  Unreadable years, artists and audio
    values say nothing.  The estimate is NULL only if no other song has a known popularity.
    """
    songs = cut_lineage(raw.dropDuplicates(["track_id"]).select(
        "track_id", "popularity", leading_year("release_date").alias("year"), F.array_distinct(quoted_names("artists")).alias("names"),
        *AUDIO_COLUMNS, F.pmod(F.xxhash64("track_id", F.lit(seed)), F.lit(FOLDS)).cast("int").alias("fold"),
    ))
    overall = songs.agg(*fold_sums("all")).first()
    songs = songs.withColumns({name: F.array(*map(F.lit, values)) for name, values in overall.asDict().items()})
    named = songs.select("track_id", "popularity", "fold", "all_sums", "all_counts", F.explode("names").alias("artist"))
    lifts = [artist_lift(F.lit(fold)) for fold in range(FOLDS + 1)]
    lifts = named.join(named.groupBy("artist").agg(*fold_sums("artist")), "artist").groupBy("track_id").agg(F.array(*map(F.avg, lifts)).alias("lifts"))
    years = songs.where("year IS NOT NULL").groupBy("year").agg(*fold_sums("year"))
    songs = songs.join(lifts, "track_id", "left").join(years, "year", "left")
    songs = cut_lineage(songs.withColumn("lifts", F.coalesce("lifts", F.array_repeat(F.lit(0.0), FOLDS + 1))))

    known = with_clues(songs.withColumn("without", F.lit(FOLDS)))
    if sum(overall["all_counts"]) < LEAST_SONGS:
        estimate = F.col(BASES[1])
    else:
        sums = products(songs)
        by_fold = [zip(best_weights(sums[fold], fold)[1:], [*BASES, *EXTRAS], strict=True) for fold in range(FOLDS)]
        estimates = [sum((-float(weight) * F.col(clue) for weight, clue in weighted if weight), F.lit(0.0)) for weighted in by_fold]
        estimate = F.array(*estimates)[F.col("fold")]
    bounded = F.when(estimate.isNotNull(), F.least(F.greatest(estimate, F.lit(0.0)), F.lit(100.0)))
    return known.select("track_id", "popularity", bounded.alias("estimate"))


def estimate_track_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's popularity estimated from the other songs of its year and artists, and from its sound."""
    return estimate_track_popularity(read_tracks_raw(spark, tables_dir))
