"""How the filters of a corpus interact: what each removes in every order, and its fair share of the removals.

What a set of filters removes together does not depend on their order.  So the
removals of all 32 sets tell what any filter removes at any step: the
difference between two of them.  Shapley shares come from the same table, as
the solution of a weighted least-squares problem, in exact fractions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored
from daybook.session import share_code

#: A: short; B: repetitive; C: many capitals; D: symbols; E: repeats an earlier document.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
REPEATS = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: All bytes that continue a character in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))
COUNTS = ["documents", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()  # at the blanks of ASCII only, as the text is bytes
    characters = len(text.translate(None, CONTINUING))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << i for i, failed in enumerate(fails))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, documents, good, toxic``.

    A document repeats an earlier one if its text is that of a smaller doc_id
    anywhere in the table.  All others are the first of their text, so the
    repeats of a part are what is left without the first ones, and no document
    has to be joined with its copies.
    """
    share_code(documents.sparkSession)

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text")
            yield batch.assign(text_key=[hashlib.sha256(text).digest() for text in texts], failed=[failed_filters(text) for text in texts])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    tested = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    ).mapInPandas(test, f"doc_id {id_type}, part string, text_key binary, failed int")
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    kind = ["part", "failed", "good", "toxic"]
    tested = stored(
        tested.join(known, F.col("doc_id") == F.col("_labelled"), "left")
        .select("doc_id", "text_key", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "tested-documents",
    )
    with_id = tested.filter("doc_id is not null")
    first = with_id.groupBy("text_key").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    repeats = F.col("failed").bitwiseOR(F.lit(REPEATS)).alias("failed")

    def signed(rows: DataFrame, sign: int, failed: Column | str = "failed") -> DataFrame:
        return rows.select("part", failed, F.lit(sign).alias("documents"), *[(F.col(c) * sign).alias(c) for c in ("good", "toxic")])

    parts = [signed(with_id, 1, repeats), signed(first, -1, repeats), signed(first, 1), signed(tested.filter("doc_id is null"), 1)]
    return reduce(DataFrame.unionAll, parts).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])


def removed_by_sets(counts: dict[int, int]) -> list[int]:
    """For each of the 32 sets of filters, how many documents it removes; ``counts`` are by failed filters."""
    return [sum(n for failed, n in counts.items() if failed & chosen) for chosen in range(ALL + 1)]


def shapley_shares(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley share of ``removed[ALL]``, by constrained least squares.

    The shares of a set's filters shall add up to what the set removes, as
    nearly as possible for all sets under Shapley's kernel weights, and
    exactly for all filters together.
    """
    size = len(FILTERS)
    rows = [[Fraction(0)] * (size + 2) for _ in range(size + 1)]
    for chosen in range(1, ALL):
        members = [i for i in range(size) if chosen >> i & 1]
        weight = Fraction(size - 1, comb(size, len(members)) * len(members) * (size - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[chosen]
    for i in range(size):  # the last unknown is the multiplier of the constraint
        rows[i][size] = rows[size][i] = Fraction(1)
    rows[size][-1] = Fraction(removed[ALL])
    for i in range(size + 1):
        pivot = next(k for k in range(i, size + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for k in range(size + 1):
            if k != i:
                rows[k] = [a - rows[k][i] * b for a, b in zip(rows[k], rows[i], strict=True)]
    return [row[-1] for row in rows[:size]]


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per language.

    Result, 600 rows per ``lang`` (``part``; null counts as empty): ``filter_order,
    step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``.  ``shapley`` is the filter's share of all removals times the 120 orders.

    Null texts count as empty.  Rows without a doc_id repeat nothing, of
    repeated rows one is the first, and a document with several labels is good
    or toxic if one of them says so.  No documents give no rows.
    """

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        total, good, toxic = (dict(zip(counts["failed"], counts[c], strict=True)) for c in COUNTS)
        removed, good_removed, toxic_removed = map(removed_by_sets, (total, good, toxic))
        shares = [int(share * factorial(len(FILTERS))) for share in shapley_shares(removed)]
        documents = sum(total.values())
        rows = []
        for order in permutations(range(len(FILTERS))):
            before = 0
            for step, i in enumerate(order, 1):
                after, own = before | 1 << i, 1 << i
                here = removed[after] - removed[before]
                rows.append((
                    counts["part"].iloc[0], "".join(FILTERS[k] for k in order), step, documents - removed[after], here, removed[own] - here,
                    removed[ALL] - removed[ALL ^ own], good_removed[after] - good_removed[before], toxic_removed[after] - toxic_removed[before], shares[i],
                ))
                before = after
        return pd.DataFrame(rows)

    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
    return failure_counts(documents, labels).groupBy("part").applyInPandas(audit, schema)


def filter_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters in all orders, for the documents of each language."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
