"""Inner equi-joins under chosen strategies, and a salted join for hot keys.

All variants return the same rows: every pair of a left and a right row with
equal keys (NULL keys never match), with one copy of the key columns.  They
differ only in how Spark executes them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import salt_bucket
from daybook.operators.aggregates import heavy_hitters

log = logging.getLogger(__name__)

On = str | Sequence[str]

# Largest side ``join_broadcast`` will ship to every task unless told otherwise.
DEFAULT_MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def _on(on: On) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_auto(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Inner join; Spark picks broadcast or sort-merge from the sides' sizes (and AQE at run time)."""
    return left.join(right, _on(on), "inner")


def estimated_bytes(df: DataFrame, row_bytes: int | None = None) -> int:
    """Upper estimate of a side's in-memory size: its row count times a row width.

    Counting is one job over ``df``; checkpoint or cache a derived side first
    when it is expensive to compute.  The default width adds up the declared
    sizes of the columns, with 64 bytes per string.
    """
    if row_bytes is None:
        row_bytes = 16
        for field in df.schema.fields:
            name = field.dataType.typeName()
            row_bytes += 64 if name in ("string", "binary") else 8
    return df.count() * row_bytes


def join_broadcast(
    left: DataFrame,
    right: DataFrame,
    on: On,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    right_bytes: int | None = None,
) -> DataFrame:
    """Inner join that sends ``right`` whole to every task, even above the session threshold.

    The size of ``right`` is checked first (``right_bytes`` if the caller
    knows it, else ``estimated_bytes``).  Above ``max_bytes`` the hint is not
    given and the join runs as a sort-merge join, which spills instead of
    failing; the rows are the same either way.
    """
    size = estimated_bytes(right) if right_bytes is None else right_bytes
    if size > max_bytes:
        log.warning("broadcast side of about %d bytes exceeds %d; using a sort-merge join", size, max_bytes)
        return join_sort_merge(left, right, on)
    return left.join(F.broadcast(right), _on(on), "inner")


def join_sort_merge(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Inner join forced to a shuffled sort-merge join by a hint; session settings are left alone."""
    return left.join(right.hint("merge"), _on(on), "inner")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: On,
    hot_keys: Sequence[object] | None = None,
    buckets: int = 23,
    hot_share: float | None = None,
) -> DataFrame:
    """Inner join that spreads the rows of hot keys over ``buckets`` tasks.

    Left rows of a hot key get a salt from a hash of their values (stable
    under retries); right rows of a hot key are copied once per salt.  Other
    keys keep salt 0 and join as usual.  Only single-column keys can be hot.
    With ``hot_share`` and no ``hot_keys``, the keys holding at least that
    share of the left rows are found first (``heavy_hitters``).  The salt
    column never reaches the output, and the rows equal ``join_auto``.
    """
    keys = _on(on)
    if hot_keys is None and hot_share is not None:
        if len(keys) != 1:
            raise ValueError("hot keys need a single join column")
        hot_keys = heavy_hitters(left, keys[0], hot_share)
    hot = list(hot_keys or [])
    if hot and len(keys) != 1:
        raise ValueError("hot keys need a single join column")
    if hot:
        is_hot_l = F.col(keys[0]).isin(hot)
        is_hot_r = F.col(keys[0]).isin(hot)
        left_salt = F.when(is_hot_l, salt_bucket(left.columns, buckets)).otherwise(F.lit(0))
        right_salts = F.when(is_hot_r, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    else:
        left_salt = F.lit(0)
        right_salts = F.array(F.lit(0))
    salted_left = left.withColumn("_salt", left_salt)
    salted_right = right.withColumn("_salt", F.explode(right_salts))
    return salted_left.join(salted_right, keys + ["_salt"], "inner").drop("_salt")
