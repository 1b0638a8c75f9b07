"""Column expressions used by the jobs.

Every helper returns a ``Column`` made of built-in Spark functions, so the work
stays in the JVM inside whole-stage code generation; none needs a Python UDF.
Helpers accept a column name or a ``Column``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = str | Column

# Text layout of a delivered event time, checked on its first 19 characters.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (first 19 characters) to ``timestamp_ntz``.

    A trailing `` UTC`` or its absence gives the same value.  NULL, empty,
    shorter or impossible text (``n/a``, month 00, hour 25) gives NULL instead
    of an error.
    """
    head = F.substring(_c(c), 1, 19)
    return F.when(head.rlike(EVENT_TIME_PATTERN), head.try_cast("timestamp_ntz"))


def event_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp; NULL stays NULL."""
    return F.to_date(_c(ts))


def time_parts(ts: ColumnLike) -> tuple[Column, Column]:
    """Hour of day 0-23 and month 1-12 of a timestamp."""
    return F.hour(_c(ts)), F.month(_c(ts))


def week_of_month(d: ColumnLike) -> Column:
    """Calendar week in the month, weeks starting on Sunday, day 1 in week 1.

    Same numbering as the legacy ``W`` date pattern with a US locale, which
    Spark's current formatter no longer accepts.
    """
    d = _c(d)
    offset = F.dayofmonth(d) + F.dayofweek(F.trunc(d, "MM")) - 2
    return (F.floor(offset / 7) + 1).cast("int")


def category_levels(c: ColumnLike, depth: int = 3) -> list[Column]:
    """First ``depth`` parts of a dotted path; missing levels are NULL."""
    parts = F.split(_c(c), r"\.")
    return [F.get(parts, i) for i in range(depth)]


def leading_year(c: ColumnLike) -> Column:
    """First four characters as an integer, NULL when they are not one."""
    return F.substring(_c(c), 1, 4).try_cast("int")


def split_name_list(c: ColumnLike) -> Column:
    """Artist list literal to an array of names.

    Removes every ``[``, ``]`` and single quote, then splits at each comma
    followed by a space.  ``[]`` gives one empty name, double quotes stay, and
    NULL gives NULL.
    """
    return F.split(F.regexp_replace(_c(c), r"[\[\]']", ""), ", ")


def quoted_names(c: ColumnLike) -> Column:
    """The names of an artist list literal, each the unchanged text between its quotes.

    A name with an apostrophe is double-quoted, and ends at a quote that a comma or the end of the list
    follows.  ``[]`` gives an empty array and NULL gives NULL.
    """
    quoted = F.regexp_extract_all(_c(c), F.lit(r"""'[^']*'|".*?"(?=, ['"]|\]$)"""), F.lit(0))
    return F.transform(quoted, lambda name: name.substr(F.lit(2), F.length(name) - 2))


def hash_id(c: ColumnLike) -> Column:
    """SHA-256 hex digest of the value's text form."""
    return F.sha2(_c(c).cast("string"), 256)


def salt_bucket(cols: Sequence[ColumnLike], buckets: int) -> Column:
    """Integer salt in ``[0, buckets)`` derived from row values.

    A hash of the values, not a random draw, so a retried task assigns every
    row the same salt as the first attempt.
    """
    return F.pmod(F.xxhash64(*[_c(c) for c in cols]), F.lit(buckets)).cast("int")


def keyed_uniform(key: ColumnLike, seed: int | str = 0) -> Column:
    """Reproducible draw in ``[0, 1)`` from a seed and a key.

    The first eight hex digits of ``md5(seed || ':' || key)`` divided by 2^32.
    The value depends on nothing but the seed and the key, so a sample built
    on it is the same whatever the partitioning, row order or retry, and other
    engines can repeat it.  A NULL key gives NULL (never sampled).
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def skewed_label(r: ColumnLike) -> Column:
    """City label of a uniform draw: ``BIG_CITY`` below 0.9, else ``SMALL_CITY_0..100``."""
    r = _c(r)
    small = F.concat(F.lit("SMALL_CITY_"), F.round((r - F.lit(0.9)) * 1000).cast("int").cast("string"))
    return F.when(r < 0.9, F.lit("BIG_CITY")).otherwise(small)


def adjacent_pairs(years: ColumnLike) -> Column:
    """How many distinct values ``y`` of the array also hold ``y - 1``.

    NULL elements are ignored and repeated values have no effect.
    """
    a = F.filter(_c(years), lambda y: y.isNotNull())
    return F.size(F.array_intersect(a, F.transform(a, lambda y: y + 1))).cast("int")


def sum_parts(c: ColumnLike) -> tuple[Column, Column]:
    """Aggregates for an order-independent sum built in steps.

    Returns the decimal sum of the values below 1e18 and the double sum of all
    others (larger, infinite or NaN).  Partial results combine with plain
    ``sum`` on each part; ``parts_value`` turns them into the total.
    """
    v = _c(c)
    fits = v.try_cast("decimal(28,10)")
    return F.sum(fits), F.sum(F.when(fits.isNull(), v.cast("double")))


def parts_value(decimal_part: ColumnLike, other_part: ColumnLike) -> Column:
    """Total of ``sum_parts`` as a double; NULL if both parts are."""
    small, others = _c(decimal_part).cast("double"), _c(other_part)
    return F.when(others.isNull(), small).otherwise(others + F.coalesce(small, F.lit(0.0)))


def exact_sum(c: ColumnLike) -> Column:
    """Sum of a double column that does not depend on the order of addition.

    Values below 1e18 are added as decimals and the total converted to double
    once, so the result is the same whatever the partitioning (a plain double
    sum can change in its last digits from run to run).  Larger, infinite and
    NaN values are added as doubles, as a plain sum would; NULLs are skipped, and a group of NULLs sums to NULL.
    """
    return parts_value(*sum_parts(c))


def case_label(conditions: Iterable[tuple[Column, object]], default: object) -> Column:
    """``CASE WHEN`` chain; a condition that is NULL falls through to the default."""
    expr = None
    for cond, value in conditions:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)
