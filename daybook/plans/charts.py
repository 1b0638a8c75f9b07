"""Song chart jobs.

Raw song rows (``tracks_raw``) name their artists in a list literal such as
``['A', 'B']``.  ``artist_rows`` turns them into one row per track and artist,
and the charts rank those rows, so a duet holds two places.

Two yearly top-100 charts are used, as the analyses they feed define them:

* ``yearly_chart``: every distinct artist row, numbered within its release
  year by popularity (descending, NULL last), then name and artist name
  (ascending, NULL first); positions 1-100.
* ``yearly_chart_with_ties``: distinct artist rows with popularity 1-100,
  competition-ranked by popularity within the year; ranks up to 100, so ties
  can give a year more than 100 rows.

The numbered chart filters on the window rank directly, which lets Spark cut
each year to its leading rows inside every map task (``WindowGroupLimit``)
before the shuffle.  The chart with ties never gathers a year's rows at all:
a row's rank depends only on its (year, popularity), so ranks are computed on
per-(year, popularity) counts and joined back.  Later steps work on chart
rows.  The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.expressions import adjacent_pairs, leading_year, quoted_names, split_name_list
from daybook.operators.aggregates import duplicate_audit, word_count
from daybook.operators.rows import meet_equal_rows
from daybook.operators.windows import consecutive_runs, gap_to_previous, top_n_rows
from daybook.session import table_path
from daybook.sources.files import read_csv, read_table


def chart_order() -> list:
    """Order of the numbered chart: popularity descending NULL last, then name and artist NULL first."""
    return [
        F.col("popularity").desc_nulls_last(),
        F.col("name").asc_nulls_first(),
        F.col("name_artist").asc_nulls_first(),
    ]


def read_tracks_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw song rows of ``tables_dir``, read with their explicit schema."""
    return read_table(spark, tables_dir, "tracks_raw", schemas.TRACKS_RAW)


def read_tracks_csv(spark: SparkSession, path: str | list[str], multiline: bool = False) -> DataFrame:
    """Raw song rows from the quoted CSV delivery (``"`` quotes and escapes), explicit schema.

    Set ``multiline`` when quoted fields may hold line breaks; Spark then
    reads each file whole in one task instead of splitting it.
    """
    return read_csv(spark, path, schema=schemas.TRACKS_RAW, multiLine=str(multiline).lower())


# ---------------------------------------------------------------- artist rows


def artist_rows(raw: DataFrame) -> DataFrame:
    """One row per track and artist named in ``artists``, with ``release_year``.

    ``release_year`` is the first four characters of ``release_date`` as an
    integer (NULL otherwise).  The list is split as ``split_name_list`` does:
    ``[]`` gives one empty name, a NULL list gives no row.  Repeated input
    rows stay repeated.
    """
    return raw.select(
        "name",
        "popularity",
        *schemas.AUDIO_COLUMNS,
        leading_year("release_date").alias("release_year"),
        "artists",
        F.explode(split_name_list("artists")).alias("name_artist"),
    )


def ingest_tracks(raw: DataFrame, target: str) -> None:
    """Write the artist-row table to ``target``, replacing its previous content."""
    artist_rows(raw).write.mode("overwrite").parquet(target)


def ingest_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows to one row per track and artist, with the release year; replaces the table."""
    target = table_path(spark, tables_dir, "tracks")
    ingest_tracks(read_tracks_raw(spark, tables_dir), target)
    return spark.read.schema(schemas.ARTIST_ROWS).parquet(target)


def distinct_artist_rows(raw: DataFrame) -> DataFrame:
    """Artist rows with exact repeats removed over all eleven columns."""
    return meet_equal_rows(artist_rows(raw)).distinct()


# ---------------------------------------------------------------- charts


def yearly_chart(rows: DataFrame, n: int = 100) -> DataFrame:
    """Positions 1..n per release year (NULL is one year) over distinct artist rows."""
    return top_n_rows(rows, "release_year", chart_order(), n, "position").select(
        "release_year", "position", "name", "name_artist", "popularity"
    )


def popularity_ranks(rated: DataFrame, n: int = 100) -> DataFrame:
    """``(release_year, popularity, rank)`` for every popularity whose competition rank is <= ``n``.

    A row's rank is 1 plus the number of rows of its year with strictly
    higher popularity, so it depends only on (year, popularity).  Rows are
    counted per (year, popularity) - at most 100 groups per year - and the
    ranks come from a running sum over those counts.
    """
    counts = rated.groupBy("release_year", "popularity").agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.partitionBy("release_year").orderBy(F.col("popularity").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = counts.withColumn("rank", (F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + 1).cast("int"))
    return ranked.where(F.col("rank") <= n).select("release_year", "popularity", "rank")


def yearly_chart_with_ties(rows: DataFrame, n: int = 100) -> DataFrame:
    """Competition rank by popularity per year over rows with popularity 1-100; rank <= n.

    Ties make the number of kept rows open-ended, so rows are never gathered
    per year: ranks are computed per (year, popularity) and joined back.  The
    rank table holds at most 100 rows per year (popularity is 1-100 and the
    year has four digits), a proven bound, so it is broadcast and the rows
    are filtered where they lie.  Equals ``top_n_with_ties`` by popularity.
    """
    rated = rows.where((F.col("popularity") >= 1) & (F.col("popularity") <= 100))
    ranks = popularity_ranks(rated, n).select(
        F.col("release_year").alias("_year"), F.col("popularity").alias("_popularity"), "rank"
    )
    same = F.col("release_year").eqNullSafe(F.col("_year")) & (F.col("popularity") == F.col("_popularity"))
    return rated.join(F.broadcast(ranks), same, "inner").select(
        "release_year", "rank", "name", "name_artist", "popularity"
    )


def yearly_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered yearly top-100 chart (ties broken by name and artist)."""
    return yearly_chart(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def yearly_chart_with_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly top-100 chart by competition rank; ties may exceed 100."""
    return yearly_chart_with_ties(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


# ---------------------------------------------------------------- per-artist results of the chart with ties


def artist_chart_songs(rows: DataFrame, n: int = 100) -> DataFrame:
    """Places per artist in the chart with ties (non-NULL names), most first."""
    return (
        yearly_chart_with_ties(rows, n)
        .groupBy("name_artist")
        .agg(F.count("name").alias("count_artist"))
        .orderBy(F.col("count_artist").desc())
    )


def artist_chart_years(rows: DataFrame, n: int = 100) -> DataFrame:
    """Distinct non-NULL chart years per artist in the chart with ties, most first."""
    return (
        yearly_chart_with_ties(rows, n)
        .groupBy("name_artist")
        .agg(F.count_distinct("release_year").alias("count_artist"))
        .orderBy(F.col("count_artist").desc())
    )


def top_artists_by_chart_songs(rows: DataFrame, k: int = 20, n: int = 100) -> DataFrame:
    """The ``k`` artists with most chart places, ties broken by name; ``position`` 1..k."""
    top = artist_chart_songs(rows, n).orderBy(F.col("count_artist").desc(), F.col("name_artist").asc()).limit(k)
    w = Window.orderBy(F.col("count_artist").desc(), F.col("name_artist").asc())
    return top.select(F.row_number().over(w).alias("position"), "name_artist", "count_artist")


def artist_chart_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart places per artist in the chart with ties."""
    return artist_chart_songs(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_chart_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart years per artist in the chart with ties."""
    return artist_chart_years(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def top_artists_by_chart_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 artists with most chart places."""
    return top_artists_by_chart_songs(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


# ---------------------------------------------------------------- per-artist results of the numbered chart


def chart_years(rows: DataFrame, n: int = 100) -> DataFrame:
    """Distinct ``(name_artist, release_year)`` of the numbered chart, a NULL year included."""
    return yearly_chart(rows, n).select("name_artist", "release_year").distinct()


def artist_adjacent_years(rows: DataFrame, n: int = 100) -> DataFrame:
    """Per charting artist: chart years ``y`` (non-NULL) whose ``y - 1`` is also a chart year."""
    gaps = gap_to_previous(chart_years(rows, n), "name_artist", "release_year", "_prev", "_gap")
    return (
        gaps.groupBy("name_artist")
        .agg(F.count(F.when(F.col("_gap") == 1, F.lit(1))).alias("count"))
        .orderBy(F.col("count").desc())
    )


def artist_repeat_years(rows: DataFrame, n: int = 100, minimum: int = 2) -> DataFrame:
    """Artists whose count of chart years following a chart year is at least ``minimum``.

    Computed through the artist's set of chart years; equals
    ``artist_adjacent_years`` where that count reaches ``minimum``.
    """
    years = yearly_chart(rows, n).groupBy("name_artist").agg(F.collect_set("release_year").alias("_years"))
    return (
        years.select("name_artist", adjacent_pairs("_years").alias("max_period"))
        .where(F.col("max_period") >= minimum)
        .orderBy(F.col("max_period").desc())
    )


def artist_longest_streak(rows: DataFrame, n: int = 100) -> DataFrame:
    """Longest run of consecutive non-NULL chart years per charting artist (0 if none).

    A NULL year has no position in a run, so an artist with no other year gets 0.
    """
    runs = consecutive_runs(chart_years(rows, n), "name_artist", "release_year")
    longest = F.coalesce(F.max("position") + 1, F.lit(0)).cast("int")
    return runs.groupBy("name_artist").agg(longest.alias("streak_years"))


def artist_chart_year_lists(rows: DataFrame, n: int = 100) -> DataFrame:
    """Per charting artist, the ascending list of its chart places' years (NULL years left out)."""
    return (
        yearly_chart(rows, n)
        .groupBy("name_artist")
        .agg(F.sort_array(F.collect_list("release_year")).alias("years"))
    )


def artist_year_gaps(rows: DataFrame, n: int = 100) -> DataFrame:
    """Per charting artist and chart year: the previous chart year and the gap to it."""
    return gap_to_previous(chart_years(rows, n), "name_artist", "release_year", "previous_year", "gap").select(
        "name_artist", "release_year", "previous_year", "gap"
    )


def artist_year_runs(rows: DataFrame, n: int = 100) -> DataFrame:
    """Per charting artist and non-NULL chart year: the start of its run and its place in it."""
    years = chart_years(rows, n).where(F.col("release_year").isNotNull())
    return consecutive_runs(years, "name_artist", "release_year").select(
        "name_artist", "release_year", "run_start", "position"
    )


def artist_adjacent_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per charting artist, chart years that directly follow another chart year."""
    return artist_adjacent_years(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_repeat_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists with at least two such years."""
    return artist_repeat_years(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_longest_streak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive chart years per artist."""
    return artist_longest_streak(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_chart_year_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted chart years per artist, one entry per place."""
    return artist_chart_year_lists(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_year_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist and chart year, the previous chart year and the gap."""
    return artist_year_gaps(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


def artist_year_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's chart years split into runs, with each year's place in its run."""
    return artist_year_runs(distinct_artist_rows(read_tracks_raw(spark, tables_dir)))


# ---------------------------------------------------------------- whole-table counts


def artist_active_years(raw: DataFrame) -> DataFrame:
    """Distinct release years per artist over rows with popularity 1-100; a NULL year counts once.

    Removing repeated rows cannot change a count of distinct years, so the
    rows are reduced straight to ``(artist, year)`` pairs: one aggregation
    with partial aggregation, then a count per artist.
    """
    rated = artist_rows(raw).where((F.col("popularity") >= 1) & (F.col("popularity") <= 100))
    pairs = rated.select("name_artist", "release_year").distinct()
    return pairs.groupBy("name_artist").agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc())


def artist_active_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct release years per artist among rated tracks."""
    return artist_active_years(read_tracks_raw(spark, tables_dir))


def track_duplicate_audit(raw: DataFrame) -> DataFrame:
    """One row: all rows, rows left after removing exact repeats, and distinct track ids."""
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("track_id").alias("distinct_track_ids"),
    )


def track_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows before and after removing repeats, and distinct track ids."""
    return track_duplicate_audit(read_tracks_raw(spark, tables_dir))


def artist_row_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist rows before and after removing exact repeats over their eleven columns."""
    return duplicate_audit(artist_rows(read_tracks_raw(spark, tables_dir)))


def track_name_word_count(raw: DataFrame) -> DataFrame:
    """Occurrences of each word of all titles, split at single spaces (empty words counted)."""
    return word_count(raw, "name", "word", "count")


def track_name_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all titles, split at single spaces."""
    return track_name_word_count(read_tracks_raw(spark, tables_dir))


def tracks_per_release_year(raw: DataFrame) -> DataFrame:
    """Distinct track ids per release year (NULL is one year), by year."""
    return (
        raw.groupBy(leading_year("release_date").alias("release_year"))
        .agg(F.count_distinct("track_id").alias("tracks"))
        .orderBy("release_year")
    )


def tracks_per_release_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks per release year."""
    return tracks_per_release_year(read_tracks_raw(spark, tables_dir))

# ---------------------------------------------------------------- catalogue


def artist_catalogue(raw: DataFrame) -> DataFrame:
    """One row per artist named in the lists, with tracks, active years, collaborators and mean popularity.

    Names are read as quoted (``quoted_names``), unlike in the charts.  Rows with equal
    ``track_id`` are copies and count once.  Each artist meets everybody on
    its tracks, itself included, so one aggregation gives the tracks (where
    it meets itself) and the collaborators (all others).
    """
    tracks = raw.select("track_id", "popularity", "release_date", F.array_distinct(quoted_names("artists")).alias("names"))
    met = (
        tracks.dropDuplicates(["track_id"])
        .select(leading_year("release_date").alias("year"), "popularity", "names", F.explode("names").alias("name_artist"))
        .withColumn("other", F.explode("names"))
    )
    own = F.col("other") == F.col("name_artist")
    return met.groupBy("name_artist").agg(
        F.count_if(own).alias("tracks"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.count_distinct("other") - 1).alias("collaborators"),
        F.avg(F.when(own, F.col("popularity"))).alias("mean_popularity"),
    )


def artist_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per artist, with its tracks, active years, collaborators and mean popularity."""
    return artist_catalogue(read_tracks_raw(spark, tables_dir))


ARTIST_CATALOGUE_SQL = """
WITH t AS (
  SELECT track_id, any_value(popularity) AS popularity, TRY_CAST(substr(any_value(release_date), 1, 4) AS INTEGER) AS year,
         list_distinct(list_transform(regexp_extract_all(any_value(artists), '''[^'']*''|"[^"]*"'), lambda x: x[2:-2])) AS names
  FROM tracks_raw GROUP BY 1
), a AS (SELECT *, unnest(names) AS name_artist FROM t),
partners AS (
  SELECT name_artist, count(DISTINCT other) AS collaborators
  FROM (SELECT name_artist, unnest(names) AS other FROM a) WHERE other <> name_artist GROUP BY 1
)
SELECT name_artist, count(*) AS tracks, min(year) AS first_year, max(year) AS last_year,
       coalesce(any_value(collaborators), 0) AS collaborators, avg(popularity) AS mean_popularity
FROM a LEFT JOIN partners USING (name_artist) GROUP BY 1
"""



# ---------------------------------------------------------------- SQL statements of the same results

ARTIST_ROWS_SQL = """
WITH ar AS (
  SELECT name, popularity, danceability, energy, speechiness, acousticness, liveness, valence,
         TRY_CAST(substr(release_date, 1, 4) AS INTEGER) AS release_year, artists,
         unnest(string_split(regexp_replace(artists, '[\\[\\]'']', '', 'g'), ', ')) AS name_artist
  FROM tracks_raw WHERE artists IS NOT NULL
), d AS (SELECT DISTINCT * FROM ar)
"""

_NUMBERED_CHART_SQL = ARTIST_ROWS_SQL + """
, chart AS (
  SELECT * FROM (
    SELECT release_year, name, name_artist, popularity,
           CAST(row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC NULLS LAST,
                name ASC NULLS FIRST, name_artist ASC NULLS FIRST) AS INTEGER) AS position
    FROM d)
  WHERE position <= 100
), y AS (SELECT DISTINCT name_artist, release_year FROM chart)
"""

_TIES_CHART_SQL = ARTIST_ROWS_SQL + """
, ties AS (
  SELECT * FROM (
    SELECT release_year, name, name_artist, popularity,
           CAST(rank() OVER (PARTITION BY release_year ORDER BY popularity DESC) AS INTEGER) AS rank
    FROM d WHERE popularity BETWEEN 1 AND 100)
  WHERE rank <= 100
)
"""

INGEST_TRACKS_SQL = ARTIST_ROWS_SQL + "SELECT * FROM ar"

YEARLY_CHART_SQL = _NUMBERED_CHART_SQL + (
    "SELECT release_year, position, name, name_artist, popularity FROM chart"
)

YEARLY_CHART_WITH_TIES_SQL = _TIES_CHART_SQL + "SELECT release_year, rank, name, name_artist, popularity FROM ties"

ARTIST_CHART_SONGS_SQL = _TIES_CHART_SQL + """
SELECT name_artist, count(name) AS count_artist FROM ties GROUP BY 1 ORDER BY 2 DESC
"""

ARTIST_CHART_YEARS_SQL = _TIES_CHART_SQL + """
SELECT name_artist, count(DISTINCT release_year) AS count_artist FROM ties GROUP BY 1 ORDER BY 2 DESC
"""

TOP_ARTISTS_BY_CHART_SONGS_SQL = _TIES_CHART_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count_artist DESC, name_artist) AS INTEGER) AS position,
       name_artist, count_artist
FROM (SELECT name_artist, count(name) AS count_artist FROM ties GROUP BY 1)
ORDER BY count_artist DESC, name_artist LIMIT 20
"""

ARTIST_ADJACENT_YEARS_SQL = _NUMBERED_CHART_SQL + """
SELECT a.name_artist, count(b.release_year) AS count
FROM y a LEFT JOIN y b ON a.name_artist = b.name_artist AND b.release_year = a.release_year - 1
GROUP BY 1 ORDER BY 2 DESC
"""

ARTIST_REPEAT_YEARS_SQL = _NUMBERED_CHART_SQL + """
SELECT a.name_artist, CAST(count(b.release_year) AS INTEGER) AS max_period
FROM y a LEFT JOIN y b ON a.name_artist = b.name_artist AND b.release_year = a.release_year - 1
GROUP BY 1 HAVING count(b.release_year) >= 2 ORDER BY 2 DESC
"""

ARTIST_LONGEST_STREAK_SQL = _NUMBERED_CHART_SQL + """
, r AS (
  SELECT name_artist,
         release_year - row_number() OVER (PARTITION BY name_artist ORDER BY release_year) AS g
  FROM y WHERE release_year IS NOT NULL
), s AS (SELECT name_artist, count(*) AS n FROM r GROUP BY name_artist, g)
SELECT a.name_artist, CAST(coalesce(max(s.n), 0) AS INTEGER) AS streak_years
FROM (SELECT DISTINCT name_artist FROM y) a LEFT JOIN s USING (name_artist)
GROUP BY 1
"""

ARTIST_CHART_YEAR_LISTS_SQL = _NUMBERED_CHART_SQL + """
SELECT name_artist,
       coalesce(list_sort(list(release_year) FILTER (WHERE release_year IS NOT NULL)), []::INTEGER[])
         AS years
FROM chart GROUP BY 1
"""

ARTIST_YEAR_GAPS_SQL = _NUMBERED_CHART_SQL + """
SELECT name_artist, release_year, previous_year, release_year - previous_year AS gap
FROM (SELECT name_artist, release_year,
             lag(release_year) OVER (PARTITION BY name_artist ORDER BY release_year ASC NULLS FIRST)
               AS previous_year
      FROM y)
"""

ARTIST_YEAR_RUNS_SQL = _NUMBERED_CHART_SQL + """
, r AS (
  SELECT name_artist, release_year,
         release_year - row_number() OVER (PARTITION BY name_artist ORDER BY release_year) AS g
  FROM y WHERE release_year IS NOT NULL
)
SELECT name_artist, release_year,
       min(release_year) OVER (PARTITION BY name_artist, g) AS run_start,
       CAST(release_year - min(release_year) OVER (PARTITION BY name_artist, g) AS INTEGER) AS position
FROM r
"""

ARTIST_ACTIVE_YEARS_SQL = ARTIST_ROWS_SQL + """
SELECT name_artist, count(*) AS count
FROM (SELECT DISTINCT name_artist, release_year FROM ar WHERE popularity BETWEEN 1 AND 100)
GROUP BY 1 ORDER BY 2 DESC
"""

TRACK_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks_raw)) AS distinct_rows,
       count(DISTINCT track_id) AS distinct_track_ids
FROM tracks_raw
"""

ARTIST_ROW_DUPLICATE_AUDIT_SQL = ARTIST_ROWS_SQL + """
SELECT count(*) AS total_rows, (SELECT count(*) FROM d) AS distinct_rows,
       count(*) - (SELECT count(*) FROM d) AS repeated_rows
FROM ar
"""

TRACK_NAME_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(name, ' ')) AS word FROM tracks_raw WHERE name IS NOT NULL)
GROUP BY 1
"""

TRACKS_PER_RELEASE_YEAR_SQL = """
SELECT TRY_CAST(substr(release_date, 1, 4) AS INTEGER) AS release_year, count(DISTINCT track_id) AS tracks
FROM tracks_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
