"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix spread over tasks.  A pass adds up its
Gram matrix, whose Cholesky factor turns the rows nearly orthogonal by a
triangular solve; the next passes repeat that on the turned rows until they
are.  The product of the factors is the matrix's R, so its singular values and
vectors are those of the vectors, with none of the precision lost that
decomposing a covariance matrix costs.  Only matrices as wide as a vector
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored
from daybook.session import share_code

#: Vectors become whole numbers: this many steps a unit, around this middle.
STEPS, MIDDLE = 64, 1_000_000
#: Entries beyond this cannot be counted in such steps.
LARGEST = 2.0**40
#: Rows count as orthogonal when no entry of their Gram matrix is further than this from the identity's.
ORTHOGONAL, PASSES = 1e-8, 6
#: Singular values below this share of the largest are rounding: the vectors do not extend there.
NOTHING = 1e-12


class Whitening(NamedTuple):
    """Fitted components: ``axes`` has a column per component, ``values`` the variances, ``total`` their sum over all dimensions."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return centred(steps, self.count, self.sums) @ self.axes / np.sqrt(self.values)


def whole_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(vec_id, steps) of the usable vectors, with the entries as packed whole numbers."""
    for batch in batches:
        found = []
        for values in batch["embedding"]:
            vector = np.asarray([np.nan] if values is None else values, dtype="f8")
            usable = len(vector) and (np.abs(vector) < LARGEST).all()  # false for NaN
            found.append((np.floor(STEPS * vector).astype("i8") + MIDDLE).tobytes() if usable else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "steps": found}).dropna(subset=["steps"])


def unpack(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype="i8").reshape(len(packed), -1)


def centred(steps: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean; whole parts are taken off first, so that nothing cancels."""
    whole, rest = np.divmod(sums, count)
    return (steps - whole) - rest / count


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of ``upper``, by substitution."""
    solved = np.empty_like(rows)
    for i in range(rows.shape[1]):
        solved[:, i] = (rows[:, i] - solved[:, :i] @ upper[:i, i]) / upper[i, i]
    return solved


def gram_matrix(vectors: DataFrame, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all rows after ``turn``; each task sends one matrix."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            rows = turn(unpack(batch["steps"]))
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "total": total.ravel()})

    found = vectors.select("steps").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    size = int(len(found) ** 0.5)
    return found.sort_values("at")["total"].to_numpy().reshape(size, size)


def upper_factor(gram: np.ndarray, rows: int, first: bool) -> np.ndarray:
    """Upper Cholesky factor.  The first one, and any that fails, takes a shift of the diagonal as large as rounding may be."""
    if not first:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # some dimensions depend on others
            pass
    size = len(gram)
    shift = 11 * size * (rows + size + 1) * np.finfo("f8").eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Up to ``components`` components of the rows of ``vectors`` (``steps``), strongest first; None without any spread."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = unpack(batch["steps"]).sum(0)
            yield pd.DataFrame({"at": np.arange(len(total)), "total": total, "rows": len(batch)})

    found = vectors.select("steps").mapInPandas(add_up, "at int, total long, rows long")
    found = found.groupBy("at").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).toPandas().sort_values("at")
    if found.empty:
        return None
    rows, sums = int(found["rows"].iloc[0]), found["total"].to_numpy()

    def turned_gram(factors: list[np.ndarray]) -> np.ndarray:
        def turn(steps: np.ndarray) -> np.ndarray:
            turned = centred(steps, rows, sums)
            for upper in factors:
                turned = solve_triangular(turned, upper)
            return turned

        return gram_matrix(vectors, turn)

    factors: list[np.ndarray] = []
    gram = turned_gram(factors)
    if not gram.any():
        return None
    total = np.trace(gram) / rows
    while np.abs(gram - np.eye(len(gram))).max() > ORTHOGONAL and len(factors) < PASSES:
        factors.append(upper_factor(gram, rows, first=not factors))
        gram = turned_gram(factors)
    # what is left of the last Gram matrix belongs to R as well
    shares, directions = np.linalg.eigh(gram)
    triangular = np.sqrt(np.maximum(shares, 0))[:, None] * directions.T
    for upper in reversed(factors):
        triangular = triangular @ upper
    _, singular, axes = np.linalg.svd(triangular)
    kept = min(components, int((singular > NOTHING * singular[0]).sum()))
    return Whitening(rows, sums, axes[:kept].T.copy(), singular[:kept] ** 2 / rows, total)


def whiten_embeddings(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Embeddings along their strongest components, each scaled to a variance of 1.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers), whose entries are
    taken in steps of 1/64.  Components are fitted to every different vector once.

    Result, a row per usable row: ``vec_id, n`` (vectors fitted), ``deviation``
    (squared distance from the mean times n squared, exact; null beyond a long),
    ``whitened`` (a value per component), ``explained`` (each component's share
    of the variance) and ``identity_error`` (how far the whitened vectors'
    covariance is from the identity at most).

    Left out are vectors that are null or empty, that hold a null, a
    non-finite entry or one beyond 2**40, and those of another length than most.  Repeated rows get
    equal results.  There are fewer components where the vectors extend in
    fewer directions, and none where all are equal.
    """
    share_code(vectors.sparkSession)
    usable = stored(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInPandas(whole_steps, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, steps binary"),
        "whole-vectors",
    )
    length = usable.groupBy(F.length("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.length("steps") == (length["length"] if length else 0))
    distinct = stored(usable.select("steps").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    count = fitted.count if fitted else distinct.count()
    error = 0.0
    if fitted:
        error = float(np.abs(gram_matrix(distinct, fitted.apply) / count - np.eye(len(fitted.values))).max())

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = {"vec_id": batch["vec_id"], "n": count, "deviation": 0, "whitened": [[]] * len(batch), "explained": [[]] * len(batch)}
            if fitted:
                steps = unpack(batch["steps"])
                result |= {
                    "deviation": squared_deviation(steps, count, fitted.sums),
                    "whitened": [*fitted.apply(steps)],
                    "explained": [fitted.values / fitted.total] * len(batch),
                }
            yield pd.DataFrame({**result, "identity_error": error})

    return usable.mapInPandas(whiten, schema)


def squared_deviation(steps: np.ndarray, count: int, sums: np.ndarray) -> pd.Series:
    """Sum over the dimensions of (count * steps - sums) squared, in whole numbers; null where a long cannot hold it."""
    whole, rest = np.divmod(sums, count)
    near = (((steps - whole).astype("f8") * count - rest) ** 2).sum(1)
    exact = (((steps - whole) * count - rest) ** 2).sum(1)
    return pd.Series(exact, dtype="Int64").mask(near > 9.2e18)


def whitening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along up to 16 whitened components, a row per component."""
    whitened = whiten_embeddings(read_table(spark, tables_dir, "embeddings"))
    return whitened.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error"
    )
