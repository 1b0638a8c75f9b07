"""Row distribution without changing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def meet_equal_rows(df: DataFrame) -> DataFrame:
    """Put equal rows into the same partition, unchanged.

    Repeats found after this need memory for one shuffle partition.  Without it,
    each scan task first holds all different rows of its part of the input, which has no repeats to speak of.
    """
    # floating-point columns are left out: grouping rewrites them (-0.0, NaN) and would shuffle again
    columns = [name for name, kind in df.dtypes if kind not in ("double", "float")]
    return df.repartition(*(columns or df.columns))


def redistribute(df: DataFrame, n: int, by: Sequence[str] | None = None, shuffle: bool = True) -> DataFrame:
    """Spread the rows of ``df`` over ``n`` partitions; the rows themselves never change.

    * ``by`` given: hash partitioning on those columns, so later joins or
      aggregations on them need no further shuffle.
    * no ``by``: round-robin rebalancing into ``n`` even partitions.
    * ``shuffle=False``: merge partitions down to ``n`` without a shuffle
      (fewer output files); this also merges the upstream work into ``n``
      tasks, so use it on small results only.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if not shuffle:
        if by:
            raise ValueError("partitioning by columns needs a shuffle")
        return df.coalesce(n)
    return df.repartition(n, *by) if by else df.repartition(n)
