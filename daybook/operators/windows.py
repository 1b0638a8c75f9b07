"""Window operators: per-group top-n, gaps, running statistics and runs.

Every window is partitioned by an entity column; none orders the whole table
in one task.  ``top_n_rows`` and ``top_n_with_ties`` filter directly on the
rank so Spark adds a partial ``WindowGroupLimit`` before the shuffle and only
the leading rows of each group leave a map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = str | Sequence[str]


def _list(c: Cols) -> list[str]:
    return [c] if isinstance(c, str) else list(c)


def top_n_rows(df: DataFrame, by: Cols, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``.

    Give ``order`` a full tie-break to make the choice among equal rows
    deterministic.
    """
    w = Window.partitionBy(*_list(by)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_n_with_ties(df: DataFrame, by: Cols, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """Rows whose competition rank within the group is at most ``n``.

    Tied rows share a rank and the next rank skips, so a group can keep more
    than ``n`` rows.
    """
    w = Window.partitionBy(*_list(by)).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)


def gap_to_previous(
    df: DataFrame, by: Cols, period: str, previous: str = "previous", gap: str = "gap"
) -> DataFrame:
    """Previous ``period`` value within the group (ascending, NULL first) and the gap to it."""
    w = Window.partitionBy(*_list(by)).orderBy(F.col(period).asc_nulls_first())
    prev = F.lag(period, 1).over(w)
    return df.withColumn(previous, prev).withColumn(gap, F.col(period) - F.col(previous))


def running_stats(
    df: DataFrame, by: Cols, order: str, value: str, mean: str = "running_mean", count: str = "running_count"
) -> DataFrame:
    """Cumulative mean and count of ``value`` up to each row, peers included.

    The frame is ``RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``, so
    rows with the same ``order`` value share one result.
    """
    w = Window.partitionBy(*_list(by)).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(mean, F.avg(value).over(w)).withColumn(count, F.count(value).over(w))


def consecutive_runs(
    df: DataFrame, by: Cols, period: str, run_start: str = "run_start", position: str = "position"
) -> DataFrame:
    """Split each group's distinct integer periods into runs of consecutive values.

    Expects one row per (group, period); a NULL period belongs to no run and
    gets NULLs.  A run's rows
    share ``period - row_number``; ``run_start`` is its first period and
    ``position`` counts from 0 within the run.
    """
    by = _list(by)
    w = Window.partitionBy(*by).orderBy(period)
    step = df.withColumn("_run", F.col(period) - F.row_number().over(w))
    run_w = Window.partitionBy(*by, "_run")
    return (
        step.withColumn(run_start, F.min(period).over(run_w))
        .withColumn(position, (F.col(period) - F.col(run_start)).cast("int"))
        .drop("_run")
    )
