"""Grouped and global aggregates.

All aggregates are DataFrame ``groupBy().agg()`` calls, so Spark plans a
partial (map-side) aggregation before the shuffle: a hot key costs one
partial row per task, not one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import salt_bucket
from daybook.operators.rows import meet_equal_rows

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: Keys, col: str | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or non-NULL values of ``col`` per group. NULL keys form groups."""
    measure = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*_keys(keys)).agg(measure.alias(name))


def count_distinct_by(df: DataFrame, keys: Keys, col: str, name: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per group."""
    return df.groupBy(*_keys(keys)).agg(F.count_distinct(col).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "sum") -> DataFrame:
    """Sum of ``value`` per ``key``, sorted by key."""
    return df.groupBy(key).agg(F.sum(value).alias(name)).orderBy(key)


def global_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``min_<c>``, ``max_<c>``, ``sum_<c>`` and ``count_<c>`` for each column."""
    exprs: list[Column] = []
    for c in cols:
        exprs += [
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
            F.sum(c).alias(f"sum_{c}"),
            F.count(c).alias(f"count_{c}"),
        ]
    return df.agg(*exprs)


def salted_count(
    df: DataFrame,
    keys: Keys,
    buckets: int = 23,
    hot_keys: Sequence[str] | None = None,
    salt_cols: Sequence[str] | None = None,
    name: str = "count",
) -> DataFrame:
    """Rows per group counted in two steps: by (key, salt), then by key.

    The salt is a hash of ``salt_cols`` (default: every column), so it spreads
    the rows of one key over ``buckets`` shuffle partitions and is stable
    under retries.  With ``hot_keys`` only rows whose (single) key is listed
    are salted; the rest keep salt 0.  The result equals ``count_by``.
    """
    keys = _keys(keys)
    salt = salt_bucket(salt_cols or df.columns, buckets)
    if hot_keys is not None:
        if len(keys) != 1:
            raise ValueError("hot_keys needs exactly one grouping key")
        salt = F.when(F.col(keys[0]).isin(list(hot_keys)), salt).otherwise(F.lit(0))
    partial = df.withColumn("_salt", salt).groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").alias(name))


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01) -> list:
    """Values of ``col`` that hold at least ``min_share`` of all rows, most frequent first.

    At most ``1 / min_share`` values can qualify, so the list brought to the
    driver has a proven bound.  One aggregation (partially aggregated before
    the shuffle) counts rows per value; NULL is never reported.  Feed the
    result to the ``hot_keys`` of ``salted_count`` or ``join_salted``.
    """
    if not 0.0 < min_share <= 1.0:
        raise ValueError("min_share must lie in (0, 1]")
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    hot = counts.where(F.col("_n") >= F.lit(min_share * total)).orderBy(F.col("_n").desc())
    return [r[0] for r in hot.limit(int(1 / min_share) + 1).collect()]


def collect_by(df: DataFrame, keys: Keys, col: str, name: str | None = None) -> DataFrame:
    """Sorted array of the non-NULL ``col`` values per group, repeats kept.

    Only for groups of bounded size: a group's array is built in one task.
    """
    return df.groupBy(*_keys(keys)).agg(F.sort_array(F.collect_list(col)).alias(name or col))


def histogram(
    df: DataFrame,
    col: str,
    lo: float,
    width: float,
    bins: int,
    on_out_of_range: str = "raise",
    bin_name: str = "bin",
    count_name: str = "count",
) -> DataFrame:
    """Counts of ``col`` per fixed-width bin, ordered by bin.

    Bin ``i`` holds ``lo + i*width <= v < lo + (i+1)*width``; the top edge
    ``lo + bins*width`` belongs to the last bin.  NaN gets bin ``bins`` and a
    NULL value a NULL bin whose count is 0 (NULLs are not counted).  Values
    outside the range fail the job, or are dropped with
    ``on_out_of_range="drop"``.  Empty bins are omitted.  ``bin`` is a double.
    """
    if on_out_of_range not in ("raise", "drop"):
        raise ValueError("on_out_of_range must be 'raise' or 'drop'")
    v = F.col(col)
    hi = lo + bins * width
    out_of_range = (v < lo) | (v > hi)
    if on_out_of_range == "drop":
        df = df.where(F.isnan(v) | ~out_of_range | v.isNull())
        bad = F.lit(None).cast("double")
    else:
        bad = F.raise_error(F.concat(F.lit(f"value outside [{lo}, {hi}] in {col}: "), v.cast("string"))).cast("double")
    b = (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v), F.lit(float(bins)))
        .when(out_of_range, bad)
        .when(v == hi, F.lit(float(bins - 1)))
        .otherwise(F.floor((v - lo) / width).cast("double"))
    )
    return df.groupBy(b.alias(bin_name)).agg(F.count(v).alias(count_name)).orderBy(bin_name)


def word_count(df: DataFrame, col: str, word: str = "word", name: str = "count") -> DataFrame:
    """Occurrences of each word, splitting at every single space.

    Case-sensitive; adjacent, leading or trailing spaces yield an empty word,
    which is counted.  NULL text yields no words.
    """
    words = df.select(F.explode(F.split(F.col(col), " ")).alias(word))
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(name))


def count_groups(df: DataFrame, outer: Keys, inner: str, name: str = "count") -> DataFrame:
    """Number of distinct non-NULL ``inner`` values per ``outer`` group."""
    return df.groupBy(*_keys(outer)).agg(F.count_distinct(inner).alias(name))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, ``distinct_rows`` and ``repeated_rows``.

    Rows are repeats when every column is equal, NULL equal to NULL.  One
    shuffle brings equal rows together; they are grouped by all columns there,
    and the groups are then summed and counted.
    """
    groups = meet_equal_rows(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
