"""Reproducible samples.

``sample_by_key`` decides membership from a seed and a key alone, so the
same rows come back whatever the partitioning, file order or task retries,
and a larger fraction with the same seed keeps a superset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import keyed_uniform


def sample_by_key(df: DataFrame, fraction: float, key: str, seed: int | str = 0) -> DataFrame:
    """Rows whose keyed draw falls below ``fraction``; rows sharing a key go together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(keyed_uniform(key, seed) < F.lit(fraction))


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Bernoulli sample without replacement (Spark's ``sample``); depends on partitioning."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
