"""Jobs over a wide event table with one hot key (``city_events``).

About nine tenths of the rows share one city, so every step is chosen for
what it does with that city:

* Counts rely on partial aggregation, which turns the hot city into one row
  per map task before any shuffle.  The salted counts spread the hot rows over
  buckets anyway, to show and check the technique; their results equal the
  plain count.
* Samples are keyed draws: a row is kept when a hash of the seed and its
  ``event_id`` falls below the fraction, so a sample is the same on every
  rerun, retry and partitioning, and SQL engines can repeat it.
* Joins of the events with an id sample come in four strategies with equal
  rows: left to Spark (and adaptive execution), broadcast of the sample behind
  a size check, sort-merge by hint, and salted on hot keys.

The ``*_SQL`` constants state the exactly-defined results in plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.expressions import keyed_uniform, salt_bucket
from daybook.operators.aggregates import salted_count
from daybook.operators.joins import (
    DEFAULT_MAX_BROADCAST_BYTES,
    join_auto,
    join_broadcast,
    join_salted,
    join_sort_merge,
)
from daybook.operators.sampling import sample_by_key
from daybook.session import cut_lineage, table_path
from daybook.sources.files import read_partitioned, read_table
from daybook.sources.tables import overwrite_partitions, spread_partitions

EVENT_COLUMNS = [f.name for f in schemas.CITY_EVENTS.fields]

# Sample names with their fractions, and the number of files each is written in.
SAMPLE_FRACTIONS = {"sample": 0.001, "sample_big": 0.003, "sample_very_big": 0.015}
SAMPLE_FILES = {"sample": 2, "sample_small": 1, "sample_big": 1, "sample_very_big": 1}
SMALL_SAMPLE_SIZE = 100
# Bytes one sampled id takes in memory (64 hex characters plus overhead), and
# the largest sample file worth writing from a single task.
SAMPLE_ROW_BYTES = 96
MAX_SAMPLE_FILE_BYTES = 1024 * 1024 * 1024
MAX_COMPACT_FILE_BYTES = 1024 * 1024 * 1024
SAMPLE_NAMES = ("sample", "sample_small", "sample_big", "sample_very_big")

STRATEGIES = ("auto", "broadcast", "sort_merge", "salted")


def read_city_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skewed event table of ``tables_dir``, read with its explicit schema."""
    return read_table(spark, tables_dir, "city_events", schemas.CITY_EVENTS)


def sample_seed(seed: int | str, name: str) -> str:
    """Seed of one named sample, so samples of one build are drawn independently."""
    return f"{seed}/{name}"


# ---------------------------------------------------------------- samples


def id_sample(events: DataFrame, name: str, seed: int | str = 0) -> DataFrame:
    """Bernoulli sample of ``event_id`` with the fraction of sample ``name``."""
    return sample_by_key(events.select("event_id"), SAMPLE_FRACTIONS[name], "event_id", sample_seed(seed, name))


def small_sample(sample: DataFrame, seed: int | str = 0, size: int = SMALL_SAMPLE_SIZE) -> DataFrame:
    """``size`` ids of ``sample`` (all when fewer): those with the smallest keyed draw.

    A global top-k: each task keeps its ``size`` best ids and one task merges them.
    """
    draw = keyed_uniform("event_id", sample_seed(seed, "sample_small"))
    return sample.orderBy(draw, "event_id").limit(size).select("event_id")


def bernoulli_samples(events: DataFrame, seed: int | str = 0) -> DataFrame:
    """``(sample, event_id)`` rows of the three Bernoulli samples, drawn in one scan.

    Each id gets one independent keyed draw per sample; an id can be in
    several samples.
    """
    tags = F.array(
        *[
            F.when(keyed_uniform("event_id", sample_seed(seed, name)) < F.lit(p), F.lit(name))
            for name, p in SAMPLE_FRACTIONS.items()
        ]
    )
    return events.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("sample"), "event_id")


def id_samples(events: DataFrame, seed: int | str = 0) -> DataFrame:
    """All four samples as ``(sample, event_id)`` rows, without writing them as tables.

    The Bernoulli samples (about 2% of the ids) are drawn in one scan and
    checkpointed, so ``sample_small`` and the samples themselves are read from
    that copy instead of scanning the events again.
    """
    drawn = cut_lineage(bernoulli_samples(events, seed))
    small = small_sample(drawn.where(F.col("sample") == "sample"), seed)
    return drawn.unionByName(small.select(F.lit("sample_small").alias("sample"), "event_id"))


def build_event_samples(
    spark: SparkSession,
    events: DataFrame,
    root: str,
    seed: int | str = 0,
    files: dict[str, int] | None = None,
    max_file_bytes: int = MAX_SAMPLE_FILE_BYTES,
) -> DataFrame:
    """Write the four samples as tables ``<root>/<name>`` of ``event_id``; return them as rows.

    ``sample`` is written in two files and the others in one each (``files``
    changes that), as long as a file stays under ``max_file_bytes``; a larger
    sample is spread over as many files as that takes, so no single task
    writes an unbounded share of the table.  The Bernoulli samples come from
    one scan of the events, checkpointed; ``sample_small`` (at most 100 ids)
    is taken from the written ``sample``.
    """
    files = {**SAMPLE_FILES, **(files or {})}
    drawn = cut_lineage(bernoulli_samples(events, seed))
    sizes = {r["sample"]: r["count"] for r in drawn.groupBy("sample").count().collect()}

    def write(df: DataFrame, name: str, rows: int) -> None:
        needed = -(-rows * SAMPLE_ROW_BYTES // max_file_bytes)
        df.repartition(max(files[name], needed)).write.mode("overwrite").parquet(f"{root}/{name}")

    for name in SAMPLE_FRACTIONS:
        write(drawn.where(F.col("sample") == name).select("event_id"), name, sizes.get(name, 0))
    write(small_sample(spark.read.parquet(f"{root}/sample"), seed), "sample_small", SMALL_SAMPLE_SIZE)
    return read_samples(spark, root)


def read_samples(spark: SparkSession, root: str) -> DataFrame:
    """The written samples as ``(sample, event_id)`` rows."""
    out = None
    for name in SAMPLE_NAMES:
        part = spark.read.schema("event_id string").parquet(f"{root}/{name}").select(
            F.lit(name).alias("sample"), "event_id"
        )
        out = part if out is None else out.unionByName(part)
    return out


def build_event_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write four id samples (0.1%, 100 of those, 0.3%, 1.5%) as tables."""
    return build_event_samples(spark, read_city_events(spark, tables_dir), table_path(spark, tables_dir, "samples"))


def sample_events_by_key(events: DataFrame, fraction: float = 0.001, seed: int | str = 0) -> DataFrame:
    """Event rows kept by a keyed draw on ``event_id``; rows sharing an id go together."""
    return sample_by_key(events, fraction, "event_id", seed)


def sample_events_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of event rows keyed on the event id."""
    return sample_events_by_key(read_city_events(spark, tables_dir))


# ---------------------------------------------------------------- joins with a sample


def join_with_strategy(
    events: DataFrame,
    sample: DataFrame,
    strategy: str = "auto",
    hot_keys: Sequence[str] | None = None,
    buckets: int = 23,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    hot_share: float | None = None,
) -> DataFrame:
    """Inner join on ``event_id`` with the chosen strategy; the rows never depend on it.

    For ``salted``, ``hot_keys`` names the ids to spread, or ``hot_share``
    finds the ids holding at least that share of the events.
    """
    if strategy == "auto":
        return join_auto(events, sample, "event_id")
    if strategy == "broadcast":
        return join_broadcast(events, sample, "event_id", max_bytes=max_broadcast_bytes)
    if strategy == "sort_merge":
        return join_sort_merge(events, sample, "event_id")
    if strategy == "salted":
        return join_salted(events, sample, "event_id", hot_keys, buckets, hot_share)
    raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")


def join_events_sample(
    events: DataFrame,
    strategy: str = "auto",
    seed: int | str = 0,
    hot_keys: Sequence[str] | None = None,
    buckets: int = 23,
) -> DataFrame:
    """Event rows whose id is in ``sample_big``, joined with the chosen strategy.

    The sample is stored first, so that Spark plans the join by its real size
    and broadcasts a small one.  Only a sort-merge join needs no size.
    """
    sample = id_sample(events, "sample_big", seed)
    if strategy != "sort_merge":
        sample = cut_lineage(sample)
    return join_with_strategy(events, sample, strategy, hot_keys, buckets).select(*EVENT_COLUMNS)


def join_events_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows whose id is in the 0.3% sample; strategy left to Spark."""
    return join_events_sample(read_city_events(spark, tables_dir), "auto")


def join_events_sample_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join with the sample broadcast behind a size check."""
    return join_events_sample(read_city_events(spark, tables_dir), "broadcast")


def join_events_sample_sort_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join as a sort-merge join; session settings untouched."""
    return join_events_sample(read_city_events(spark, tables_dir), "sort_merge")


def join_events_sample_salted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same join with hot keys salted over buckets."""
    return join_events_sample(read_city_events(spark, tables_dir), "salted")


def sample_join_counts(
    events: DataFrame, samples: DataFrame, strategy: str = "auto", hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Matched event rows per sample, one join for all samples; a sample with no match shows 0."""
    spark = events.sparkSession
    if strategy == "broadcast":
        samples = cut_lineage(samples)
    matched = (
        join_with_strategy(events.select("event_id"), samples, strategy, hot_keys)
        .groupBy("sample")
        .agg(F.count(F.lit(1)).alias("matched_rows"))
    )
    names = spark.createDataFrame([(n,) for n in SAMPLE_NAMES], "sample string")
    return names.join(F.broadcast(matched), "sample", "left").select(
        "sample", F.coalesce("matched_rows", F.lit(0)).alias("matched_rows")
    )


def sample_join_counts_job(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Event rows matched by each sample; the join strategy is Spark's choice."""
    events = read_city_events(spark, tables_dir)
    return sample_join_counts(events, id_samples(events), strategy)


# ---------------------------------------------------------------- counts per city


def city_event_counts(events: DataFrame, day: str = "2020-11-01", distinct: bool = False) -> DataFrame:
    """Events per city on one ``date`` text: all ids, or distinct ids; most first."""
    measure = F.count_distinct("event_id") if distinct else F.count("event_id")
    return (
        events.where(F.col("date") == day)
        .groupBy("city")
        .agg(measure.alias("event_count"))
        .orderBy(F.col("event_count").desc())
    )


def city_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per city on one day."""
    return city_event_counts(read_city_events(spark, tables_dir))


def city_distinct_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event ids per city on one day."""
    return city_event_counts(read_city_events(spark, tables_dir), distinct=True)


def daily_city_event_counts(events: DataFrame) -> DataFrame:
    """Events per (date, city) over all days, by date then count descending.

    The per-day view of the hot city: one aggregation, partially aggregated
    before the shuffle, for all dates at once instead of one job per day.
    """
    return (
        events.groupBy("date", "city")
        .agg(F.count("event_id").alias("event_count"))
        .orderBy("date", F.col("event_count").desc())
    )


def daily_city_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per date and city over all days."""
    return daily_city_event_counts(read_city_events(spark, tables_dir))


def city_counts_salted(
    events: DataFrame, buckets: int = 23, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Rows per city over all dates, counted per (city, salt) and then per city; most first.

    Every row is salted unless ``hot_keys`` names the cities to salt.
    """
    return (
        salted_count(events, "city", buckets, hot_keys, salt_cols=EVENT_COLUMNS, name="final_sum")
        .orderBy(F.col("final_sum").desc())
    )


def city_counts_salted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per city, counted in two steps over 23 salt buckets."""
    return city_counts_salted(read_city_events(spark, tables_dir))


def city_counts_hot_salted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per city, salting only the hot city."""
    return city_counts_salted(read_city_events(spark, tables_dir), hot_keys=["BIG_CITY"])


def salted_bucket_counts(events: DataFrame, buckets: int = 23) -> DataFrame:
    """Rows per (salt, city), the salt a hash of the row's values in ``[0, buckets)``."""
    return (
        events.groupBy(salt_bucket(EVENT_COLUMNS, buckets).alias("salt"), "city")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def salted_bucket_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per salt bucket and city, to inspect the spread of the hot city."""
    return salted_bucket_counts(read_city_events(spark, tables_dir))


def approx_city_distinct_events(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ids (HyperLogLog++, about 1.6% error) and exact rows per (date, city)."""
    return events.groupBy("date", "city").agg(
        F.approx_count_distinct("event_id", rsd).alias("distinct_events"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_city_distinct_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids and exact rows per date and city."""
    return approx_city_distinct_events(read_city_events(spark, tables_dir))


# ---------------------------------------------------------------- compaction


def compact_city_events(
    events: DataFrame, target: str, files_per_date: int = 1, max_file_bytes: int = MAX_COMPACT_FILE_BYTES
) -> None:
    """Rewrite the events into ``target`` partitioned by ``date``, ``files_per_date`` files each.

    A date whose rows would make files above ``max_file_bytes`` gets as many
    more files as that takes, so the hot date is never written by a single
    task (see ``spread_partitions``).  A date gets at most its file count.
    Each date folder is replaced only when the write job commits, so readers
    never see a half-written date.
    """
    spread = spread_partitions(events.select(*EVENT_COLUMNS), ["date"], files_per_date, max_file_bytes)
    overwrite_partitions(spread, target, ["date"])


def compact_city_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the table with a set number of files per date."""
    target = table_path(spark, tables_dir, "city_events_compacted")
    compact_city_events(read_city_events(spark, tables_dir), target)
    return read_partitioned(spark, target, schemas.CITY_EVENTS).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the same results


def _draw_sql(seed: str, key: str = "event_id") -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS BIGINT) / 4294967296.0"


CITY_EVENT_COUNTS_SQL = """
SELECT city, count(event_id) AS event_count FROM city_events
WHERE date = '2020-11-01' GROUP BY city ORDER BY event_count DESC
"""

CITY_DISTINCT_EVENT_COUNTS_SQL = """
SELECT city, count(DISTINCT event_id) AS event_count FROM city_events
WHERE date = '2020-11-01' GROUP BY city ORDER BY event_count DESC
"""

CITY_COUNTS_SQL = """
SELECT city, count(*) AS final_sum FROM city_events GROUP BY city ORDER BY final_sum DESC
"""

SAMPLE_EVENTS_BY_KEY_SQL = f"""
SELECT * FROM city_events WHERE {_draw_sql("0")} < 0.001
"""

EVENT_SAMPLES_SQL = f"""
WITH s AS (SELECT event_id FROM city_events WHERE {_draw_sql("0/sample")} < 0.001)
SELECT 'sample' AS sample, event_id FROM s
UNION ALL
SELECT 'sample_small', event_id FROM (
  SELECT event_id FROM s ORDER BY {_draw_sql("0/sample_small")}, event_id LIMIT 100)
UNION ALL
SELECT 'sample_big', event_id FROM city_events WHERE {_draw_sql("0/sample_big")} < 0.003
UNION ALL
SELECT 'sample_very_big', event_id FROM city_events WHERE {_draw_sql("0/sample_very_big")} < 0.015
"""

SAMPLE_JOIN_COUNTS_SQL = f"""
WITH samples AS ({EVENT_SAMPLES_SQL}),
names AS (SELECT * FROM (VALUES ('sample'), ('sample_small'), ('sample_big'), ('sample_very_big')) t(sample))
SELECT names.sample, count(e.event_id) AS matched_rows
FROM names LEFT JOIN samples ON names.sample = samples.sample
LEFT JOIN city_events e ON e.event_id = samples.event_id
GROUP BY names.sample
"""

JOIN_EVENTS_SAMPLE_SQL = f"""
SELECT e.event_id, e.date, e.city, e.skew_key
FROM city_events e
JOIN (SELECT event_id FROM city_events WHERE {_draw_sql("0/sample_big")} < 0.003) s USING (event_id)
"""

COMPACT_CITY_EVENTS_SQL = "SELECT event_id, date, city, skew_key FROM city_events"

STREAM_CITY_EVENT_COUNTS_SQL = """
SELECT city, count(*) AS event_count FROM city_events GROUP BY city
"""


def sample_join_counts_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_join_counts`` with the samples broadcast (behind the size check)."""
    return sample_join_counts_job(spark, tables_dir, "broadcast")


def sample_join_counts_sort_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_join_counts`` as a sort-merge join; the counts equal the other strategies'."""
    return sample_join_counts_job(spark, tables_dir, "sort_merge")

DAILY_CITY_EVENT_COUNTS_SQL = """
SELECT date, city, count(event_id) AS event_count FROM city_events
GROUP BY date, city ORDER BY date, event_count DESC
"""
